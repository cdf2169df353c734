"""Tests for the built-in queries, run against the sample tables."""

from __future__ import annotations

import re
from hashlib import sha256
from statistics import mean

import pytest
from tokenizers import Tokenizer

from oddspend.llm import queries, queries_sql
from oddspend.queries.inputs import table
from tests.comparing import assert_same_rows, collect_as_dict, run_sql
from tests.llm.test_suffix_dedup import reference_dedup


@pytest.fixture(scope="module")
def texts(spark, small_tables) -> dict[int, str]:
    return collect_as_dict(table(spark, small_tables, "documents"), "doc_id", "text")


def test_token_digests(spark, small_tables, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    actual = collect_as_dict(
        queries.token_digests(spark, small_tables),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}


def test_quality_verdicts_match_sql_counts_and_agree_with_labels(spark, medium_tables):
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    expected = run_sql(queries_sql.TEXT_COUNTS_SQL, medium_tables)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    labeled_df = (
        verdicts_df.filter("not base_failed")
        .drop("quality")
        .join(table(spark, medium_tables, "labels"), "doc_id")
    )
    assert mean(row.kept == row.quality for row in labeled_df.collect()) > 0.98


def test_repeated_passages(spark, small_tables, texts):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_dedup(texts.items(), 200)
    }
    actual_df = queries.repeated_passages(spark, small_tables)
    assert (
        collect_as_dict(
            actual_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_tables):
    held_out_df = queries.quality_scores(spark, medium_tables).filter("held_out")
    labeled_rows = held_out_df.join(
        table(spark, medium_tables, "labels"), "doc_id"
    ).collect()
    assert mean(row.predicted == row.quality for row in labeled_rows) > 0.97


def test_shingle_components_match_sql(spark, medium_tables):
    expected = run_sql(queries_sql.SHINGLE_COMPONENTS_SQL, medium_tables)
    assert_same_rows(queries.shingle_components(spark, medium_tables), expected)
