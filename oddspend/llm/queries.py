"""Predefined queries that apply the corpus operators to the ``documents`` table in a data directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from oddspend.llm import bpe
from oddspend.llm.jaccard_join import jaccard_components
from oddspend.llm.line_dedup import dedup_lines
from oddspend.llm.mixing import cyclic_curriculum, plan_mix
from oddspend.llm.pii import pseudonymize
from oddspend.llm.quality_classifier import classify, fit_classifier
from oddspend.llm.quality_rules import score_quality
from oddspend.llm.suffix_dedup import remove_repeats
from oddspend.queries.inputs import table

PSEUDONYM_SECRET = "spark.oddspend.pseudonymSecret"


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """The tokenizer ``word_bpe_49k.json`` from a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    encoded = bpe.encode(table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, rule votes, quality score and filter decision."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage and training positions in a mix with round-robin source weights of 1, 2 and 3."""
    docs = table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_curriculum(docs)).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of 2."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and return per-document removal statistics."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret configured in ``spark.oddspend.pseudonymSecret``."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonymize(
        table(spark, data_dir, "documents").select("doc_id", "text"),
        secret or "not a secret",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier with a third of the documents ``held_out``, then score every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_classifier(
        docs, table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return classify(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_components(table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
