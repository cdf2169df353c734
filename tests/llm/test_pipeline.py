from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

FOOTER = "This made-up footer closes many of the documents."


def test_each_stage_transforms_previous_stage_output(spark, folder, tokenizer_dir):
    clean_rows = [
        (doc_id, f"{prose(doc_id)}\n{FOOTER}", "big" if doc_id > 2 else None)
        for doc_id in range(30)
    ]
    duplicate_row = (40, clean_rows[1][1], "big")
    rewrapped_row = (41, prose(2).replace("\n", " "), "big")
    low_quality_rows = [
        (50 + i, text, "big")
        for i, text in enumerate([*EDGE_CASE_TEXTS, *map(junk, range(6))])
    ]
    docs = documents(
        spark,
        [*clean_rows, clean_rows[0], duplicate_row, rewrapped_row, *low_quality_rows],
        "source",
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, tokenized = stage_outputs

    assert sorted(row.doc_id for row in filtered) == [0, *range(30), 40, 41]
    assert sorted(row.doc_id for row in line_deduped) == [*range(30), 41]
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == list(range(30))
    repeat_counts = Counter(row.doc_id for row in mixed)
    assert [repeat_counts[doc_id] for doc_id in range(3)] == [3, 3, 3] and len(
        repeat_counts
    ) < 30
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    ordered_tokens = [
        (row.doc_id, row.token_ids)
        for row in sorted(tokenized, key=lambda row: row.training_order)
    ]
    assert ordered_tokens == [
        (row.doc_id, tokenizer.encode(row.text).ids) for row in mixed
    ]


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, [], "lang", "source").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
