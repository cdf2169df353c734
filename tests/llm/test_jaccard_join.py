from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm import jaccard_join
from oddspend.llm.corpus import settle
from oddspend.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_components,
    similar_pairs,
)
from oddspend.llm.linking import UnionFind
from oddspend.llm.signature_tree import similar_sets
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    prose,
    with_conflicting_columns,
    words_in,
)
from tests.sessions import get_shuffle_write_bytes


def reference_shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in words_in(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_edges(sets, threshold: Fraction) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    }


def reference_components(sets, edges) -> dict[int, tuple[int, int]]:
    component_ids = list(range(len(sets)))
    while unmerged_edges := [
        (i, j) for i, j in edges if component_ids[i] != component_ids[j]
    ]:
        for i, j in unmerged_edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(sets)
    }


def make_texts_near_threshold() -> list[str | None]:
    rng = random.Random(4)
    vocab = [f"w{i}" for i in range(400)]

    def replace_words(words: list[str], num_changes: int) -> str:
        positions = rng.sample(range(len(words)), num_changes)
        return " ".join(
            f"new{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(words)
        )

    chain = [" ".join(vocab[start : start + 32]) for start in (0, 4, 8, 12, 17, 21)]
    nested = [
        " ".join(vocab[100 : 100 + length])
        for length in (3, 4, 5, 7, 8, 34, 44, 58, 59, 78)
    ]
    variants = [replace_words(vocab[200:280], rng.randrange(5)) for _ in range(70)]
    boilerplate = [
        f"{' '.join(vocab[300:320])} {prose(seed, 1 + seed % 7)}" for seed in range(40)
    ]
    cases = ["TWO\twords", "ÉCOLE", "école", "la " * 9, "la " * 50]
    texts = [
        *chain,
        *nested,
        *variants,
        *boilerplate,
        *cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 8),
)
def test_signature_tree_does_not_prune_similar_pairs(sets, threshold_eighths):
    actual = similar_sets(
        pa.array(map(list, sets)),
        Fraction(threshold_eighths, 8),
        UnionFind(range(len(sets))),
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(
        reference_edges(sets, Fraction(threshold_eighths, 8))
    )


@pytest.mark.parametrize(
    "session, similarity",
    [
        ("spark", JaccardSettings()),
        ("divided_spark", JaccardSettings()),
        ("spark", JaccardSettings(2, 0.9)),
    ],
)
def test_components_match_brute_force(request, session, similarity):
    texts = make_texts_near_threshold()
    sets = [reference_shingles(text, similarity.width) for text in texts]
    actual_df = jaccard_components(
        corpus(request.getfixturevalue(session), texts), similarity
    )
    expected = reference_components(sets, reference_edges(sets, similarity.ratio))
    assert (
        collect_as_dict(actual_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_similar_pairs_lists_each_edge_between_distinct_sets_once(divided_spark):
    texts = make_texts_near_threshold()
    sets = [reference_shingles(text) for text in texts]
    representative_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    pairs_df, membership_df = similar_pairs(corpus(divided_spark, texts))
    assert (
        collect_as_dict(membership_df, "doc_id", "representative_id")
        == representative_ids
    )
    expected = {
        edge
        for edge in reference_edges(sets, Fraction(3, 4))
        if set(edge) <= set(representative_ids.values())
    }
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_keeps_one_document_per_component_and_preserves_schema(spark):
    prefix = prose(1, 40_000)
    expected = [
        (None, prose(5)),
        (1, prefix),
        (3, f"{prefix} {prose(2, 20_000)}"),
        (4, None),
        (5, ""),
        (5, prose(6)),
    ]
    duplicates = [
        (1, prefix),
        (2, f"{prefix} {prose(3, 2_000)}"),
        (4, None),
        (6, prose(5)),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_blank_documents_form_singleton_components(spark, texts):
    actual = collect_as_dict(
        jaccard_components(corpus(spark, texts)), "doc_id", "n_shingles", "component_id"
    )
    assert actual == {doc_id: (0, doc_id) for doc_id in range(len(texts))}


def test_no_step_shuffles_all_prefixes_at_once(spark, monkeypatch):
    def record_shuffle_bytes(df):
        bytes_before = get_shuffle_write_bytes(spark)
        materialized_df = settle(df)
        bytes_per_step.append(get_shuffle_write_bytes(spark) - bytes_before)
        return materialized_df

    # Synthetic texts with no words in common. Each has 3,200 shingles and a prefix length of 1,100.
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(3_204)) for doc_id in range(60)]
    bytes_per_step = []
    monkeypatch.setattr(jaccard_join, "settle", record_shuffle_bytes)
    assert collect_as_dict(
        jaccard_components(corpus(spark, texts)), "doc_id", "component_id"
    ) == {n: n for n in range(60)}
    assert max(bytes_per_step) < 8 * 1_100 * len(texts)
