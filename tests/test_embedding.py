from __future__ import annotations

import hashlib
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from oddspend.functions.matrices import to_matrix
from oddspend.operators.embedding import (
    HashingEncoder,
    ModelEncoder,
    embed_text,
    embedding_profile,
)
from oddspend.queries.search import embed_with_sentence_model
from oddspend.sources.embeddings import EmbeddingStore
from oddspend.sources.sentence_models import SentenceTransformerModel
from tests.building import make_transactions
from tests.comparing import collect_as_dict


def test_hashing_encoder_matches_reference_implementation(spark):
    texts = [
        "tea",
        "tea tea cake",
        "cake tea tea",
        "one two three four five six seven eight nine",
        "",
        None,
    ]
    expected = np.zeros((len(texts), 8))
    for row, text in zip(expected, texts):
        for word in (text or "").split():
            digest = hashlib.md5(word.encode()).hexdigest()
            row[int(digest[:8], 16) % 8] += 1 if digest[8] < "8" else -1
        row /= np.linalg.norm(row) or 1
    embedded_df = embed_text(
        make_transactions(spark, texts), "description", HashingEncoder(8)
    )
    assert to_matrix(
        embedded_df.toArrow().sort_by("transaction_id")["embedding"]
    ) == pytest.approx(expected)


def test_embedding_profile_supports_hashed_vectors(spark):
    profile = embedding_profile(
        embed_text(
            make_transactions(spark, ["tea", "tea", "tea cake", ""]), "description"
        )
    ).first()
    assert (
        profile.vector_count,
        profile.zero_vectors_count,
        profile.duplicate_vectors_count,
    ) == (4, 1, 1)


def test_model_encoder_deduplicates_and_batches_texts(spark):
    encoded_count = spark.sparkContext.accumulator(0)

    def fake_model(texts: list[str]) -> np.ndarray:
        encoded_count.add(len(texts))
        return np.array([[len(text), len(texts) <= 2] for text in texts])

    texts = ["x" * length for length in range(40)] * 2 + [None]
    df = embed_text(
        make_transactions(spark, texts),
        "description",
        ModelEncoder(lambda: fake_model, batch_size=2),
    )
    assert [row.embedding for row in sorted(df.collect())] == [
        [len(text or ""), 1] for text in texts
    ]
    assert encoded_count.value == 40


def test_text_exceeding_max_seq_length_is_not_truncated(monkeypatch):
    tokenizer = SimpleNamespace(tokenize=str.split, convert_tokens_to_string=" ".join)

    def encode(texts: list[str], batch_size: int) -> np.ndarray:
        return np.array(
            [[text.split()[:10].count(word) for word in "ab"] for text in texts], float
        )

    fake_model = SimpleNamespace(max_seq_length=10, tokenizer=tokenizer, encode=encode)
    fake_module = SimpleNamespace(SentenceTransformer=lambda name, device: fake_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    short_embedding, long_embedding = SentenceTransformerModel()()(
        ["a", "a " * 30 + "b " * 40]
    )
    assert (short_embedding.tolist(), long_embedding.tolist()) == (
        [1, 0],
        pytest.approx([0.6, 0.8]),
    )


def test_embedding_requires_text_column_and_model_config(spark, small_tables):
    with pytest.raises(ValueError, match="cleaned_description"):
        embed_text(make_transactions(spark, ["tea"]))
    with pytest.raises(ValueError, match="spark.oddspend.sentenceModel"):
        embed_with_sentence_model(spark, small_tables)


def test_store_loads_rows_without_vectors_then_joins_saved_vectors_by_id(
    spark, folder, caplog
):
    store = EmbeddingStore(spark, folder)
    df = make_transactions(spark, ["tea", "cake", "bread"])
    store.save_rows(df)
    assert store.load().columns == df.columns and "rows alone" in caplog.text
    store.save_vectors(
        df.filter("amount > 10").selectExpr(
            "transaction_id", "array(amount) as embedding"
        )
    )
    assert collect_as_dict(store.load(), "description", "embedding") == {
        "tea": None,
        "cake": [11],
        "bread": [12],
    }
