"""Convert raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. The first stage drops
null and empty texts, the second removes duplicate rows, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
)

from oddspend.llm import bpe
from oddspend.llm.jaccard_join import drop_near_duplicates
from oddspend.llm.line_dedup import drop_repeated_lines
from oddspend.llm.mixing import cyclic_curriculum, plan_mix
from oddspend.llm.quality_rules import drop_low_quality
from oddspend.llm.queries import load_word_vocabulary
from oddspend.queries.inputs import resolve_output_dir, table
from oddspend.sources.scratch import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (keeping the first), drop documents with no words left, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each appearing up to three times according to the curriculum."""
    return plan_mix(docs, cyclic_curriculum(docs)).training_rows(with_positions=False)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and decoded text. Sort by ``training_order`` to restore the mix order."""
    vocabulary = load_word_vocabulary()
    storage_order = struct(
        regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1)
        .try_cast("int")
        .alias("part"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    encoded_df = bpe.encode(
        docs.withColumn("training_order", storage_order),
        vocabulary,
        carry=["training_order"],
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id", n_tokens, "token_ids", "decoded", "training_order"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes Parquet output that the next stage reads.

    Output goes to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = table(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
