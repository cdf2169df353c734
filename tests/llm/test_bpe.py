from __future__ import annotations

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from oddspend.llm import bpe
from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    prose,
    with_conflicting_columns,
)

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def make_fuzz_texts() -> list[str]:
    """Generate random strings from fragments that can affect pre-tokenization boundaries."""
    rng = random.Random(1)
    fragments = [
        *"aZéßİΣ1.,'<| \n\t\r ́\u0085\u001c😀",
        "'s",
        "  ",
        "<|endoftext|>",
        "word",
    ]
    return ["".join(rng.choices(fragments, k=40)) for _ in range(150)]


def assert_matches_reference_tokenizer(spark, rows, path, **options):
    vocabulary = bpe.Vocabulary.load(path)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, **options
    )
    actual = [
        (row.doc_id, row.token_ids, row.decoded)
        for row in bpe.decode(encoded_df, vocabulary).collect()
    ]
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_edge_case_long_and_duplicate_rows_match_reference_tokenizer(
    spark, tokenizer_dir, name
):
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(), prose(1, 60_000), "z" * 20_000]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "same id, other text"),
        (None, "no id"),
    ]
    assert_matches_reference_tokenizer(spark, rows, f"{tokenizer_dir}/{name}")


@pytest.mark.parametrize("frequent_words", [0, 20])
def test_encode_preserves_positions_of_non_broadcast_words(
    divided_spark, tokenizer_dir, frequent_words
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(8))]),
        (9, prose(0)),
        (9, prose(50)),
        (None, prose(51)),
    ]
    assert_matches_reference_tokenizer(
        divided_spark,
        rows,
        f"{tokenizer_dir}/{WORD_ENDS}",
        frequent_words=frequent_words,
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/{BYTE_LEVEL}"
    tokenizer = Tokenizer.from_file(path)
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    id_lists = [None, [], [10**6, None, -1], truncated_ids]
    encoded_df = make_df(spark, "no int, token_ids array<int>", enumerate(id_lists))
    decoded_df = bpe.decode(encoded_df, bpe.Vocabulary.load(path)).orderBy("no")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "",
        tokenizer.decode(truncated_ids),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    vocabulary = bpe.Vocabulary.load(f"{tokenizer_dir}/{WORD_ENDS}")
    decoded_df = bpe.decode(bpe.encode(corpus(spark, []), vocabulary), vocabulary)
    assert (decoded_df.columns, decoded_df.collect()) == (
        ["doc_id", "token_ids", "decoded"],
        [],
    )


def test_load_rejects_position_dependent_tokenizer(tokenizer_dir, folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_LEVEL}")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{folder}/prefixed.json")
    with pytest.raises(ValueError, match="each word on its own"):
        bpe.Vocabulary.load(f"{folder}/prefixed.json")


def test_worker_reuses_tokenizer_across_tasks(spark, tokenizer_dir, monkeypatch):
    vocabulary = bpe.Vocabulary.load(f"{tokenizer_dir}/{WORD_ENDS}")
    tokenizer_spy = Mock(wraps=Tokenizer)
    words_df = make_df(spark, "word string", [("tea",)])
    monkeypatch.setattr(bpe, "Tokenizer", tokenizer_spy)
    monkeypatch.setattr(type(words_df), "mapInArrow", lambda df, func, schema: func)
    map_func = bpe._build_word_table(words_df, vocabulary)
    actual = [
        batch["ids"][0].as_py()
        for _ in range(3)
        for batch in map_func([pa.record_batch({"word": ["tea"]})])
    ]
    assert (
        actual
        == [
            Tokenizer.from_str(vocabulary.definition)
            .encode("tea", add_special_tokens=False)
            .ids
        ]
        * 3
    )
    assert tokenizer_spy.from_str.call_count == 1


def test_few_rare_words_do_not_add_python_worker_to_last_stage(spark, tokenizer_dir):
    encoded_df = bpe.encode(
        corpus(spark, ["tea for two"]),
        bpe.Vocabulary.load(f"{tokenizer_dir}/{WORD_ENDS}"),
    )
    assert len(encoded_df.collect()) == 1
    last_stage = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Exchange")[0]
    )
    assert last_stage.partition("Initial Plan")[0].count("MapInArrow") == 1
