from __future__ import annotations

import numpy as np
import pytest

from oddspend import limits
from oddspend.session import clone_session
from oddspend.sources.vector_index import IndexSettings, VectorIndex
from tests import brute_force
from tests.building import make_skewed_vectors, make_df, make_vector_df
from tests.comparing import collect_as_dict

ARRIVALS_SCHEMA = "arrival_no long, transaction_id string, embedding array<float>"


def search_neighbor_ids(
    index: VectorIndex, queries: np.ndarray, k: int
) -> list[list[int]]:
    neighbors = (
        index.search(make_vector_df(index.spark, queries), k)
        .toPandas()
        .sort_values(["id", "neighbor_rank"])
    )
    return neighbors["neighbor_id"].to_numpy().reshape(len(queries), -1).tolist()


@pytest.mark.parametrize(
    ("index_type", "metric"), [("flat", "cosine"), ("flat", "l2"), ("ivf", "cosine")]
)
def test_search_returns_exact_neighbors_after_reload_and_append(
    spark, folder, index_type, metric
):
    corpus = make_skewed_vectors(200)
    queries = make_skewed_vectors(30, seed=1)
    settings = IndexSettings(index_type, metric, id_column="id", cells=6)
    VectorIndex.build(make_vector_df(spark, corpus[:150]), folder, settings)
    for _ in range(2):
        VectorIndex.load(spark, folder).append(
            make_vector_df(spark, corpus[150:], first_id=150), "later"
        )
    assert search_neighbor_ids(
        VectorIndex.load(spark, folder), queries, 40
    ) == brute_force.neighbors(queries, corpus, 40, metric)


def test_product_quantization_is_lossless_with_few_distinct_subvectors(spark, folder):
    corpus = make_skewed_vectors(200)
    queries = make_skewed_vectors(30, seed=1)
    VectorIndex.build(
        make_vector_df(spark, corpus),
        folder,
        IndexSettings("pq", "squared_l2", id_column="id"),
    )
    index = VectorIndex.load(spark, folder)
    assert search_neighbor_ids(index, queries, 5) == brute_force.neighbors(
        queries, corpus, 5, "squared_l2"
    )
    stored_df = index.points().vectors
    assert (
        "embedding" not in stored_df.columns and len(stored_df.first().vector_key) == 8
    )


def test_empty_index_is_trained_on_first_append_only(spark, folder):
    vectors_df = make_vector_df(spark, make_skewed_vectors(60))
    VectorIndex.build(
        vectors_df.limit(0), folder, IndexSettings("ivf", "l2", 16, "id", cells=4)
    )
    assert not VectorIndex.load(spark, folder).is_trained
    VectorIndex.load(spark, folder).append(vectors_df, "first")
    trained_index = VectorIndex.load(spark, folder)
    centroids = trained_index.points().centres
    assert trained_index.is_trained and centroids.shape == (4, 16)
    trained_index.append(
        make_vector_df(spark, make_skewed_vectors(60, seed=3) + 5, first_id=60),
        "second",
    )
    assert np.array_equal(VectorIndex.load(spark, folder).points().centres, centroids)


def test_append_assigns_contiguous_slots_and_rejects_invalid_vectors(spark, folder):
    initial_df = make_df(
        spark, ARRIVALS_SCHEMA, [(None, "b", [3.0, 4.0]), (None, "a", [0.0, 0.0])]
    )
    index = VectorIndex.build(initial_df, folder, IndexSettings(numbered=True))
    index.append(
        make_df(spark, ARRIVALS_SCHEMA, [(9, None, [2.0, 0.0]), (5, "a", [0.0, 2.0])]),
        "one",
        "arrival_no",
    )
    index.append(
        make_df(
            spark,
            ARRIVALS_SCHEMA,
            [(11, "c", [1.0]), (12, "d", None), (13, "e", [5.0, 0.0])],
        ),
        "two",
    )
    assert collect_as_dict(
        index.entries("embedding"), "slot", "transaction_id", "embedding"
    ) == {
        0: ("a", [0, 0]),
        1: ("b", [0.6, 0.8]),
        2: ("a", [0, 1]),
        3: ("3", [1, 0]),
        4: ("e", [1, 0]),
    }
    assert collect_as_dict(index.rejected(), "transaction_id", "reason") == {
        "c": "wrong_dimension",
        "d": "missing",
    }


def test_rebuild_replaces_index_atomically(spark, folder):
    settings = IndexSettings(dimension=3, id_column="id")
    vectors_df = make_vector_df(spark, np.eye(3))
    with pytest.raises(FileNotFoundError, match="build it first"):
        VectorIndex.load(spark, folder)
    VectorIndex.build(vectors_df, folder, settings)
    with pytest.raises(Exception, match="stopped"):
        VectorIndex.build(
            vectors_df.filter("isnull(raise_error('stopped'))"), folder, settings
        )
    assert VectorIndex.load(spark, folder).points().count == 3
    VectorIndex.build(vectors_df.filter("id = 1"), folder, settings)
    assert VectorIndex.load(spark, folder).entries().collect() == [(1,)]


@pytest.mark.parametrize(
    "setting",
    [{"index_type": "hnsw"}, {"metric": "dot"}, {"index_type": "pq", "dimension": 12}],
)
def test_unsupported_index_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        IndexSettings(**setting)


@pytest.mark.parametrize(("index_type", "metric"), [("flat", "cosine"), ("pq", "l2")])
def test_cached_index_returns_exact_neighbors_and_is_invalidated_on_append(
    spark, folder, index_type, metric
):
    corpus = make_skewed_vectors(200)
    queries = make_skewed_vectors(30, seed=1)
    index = VectorIndex.build(
        make_vector_df(spark, corpus),
        folder,
        IndexSettings(index_type, metric, id_column="id"),
    )
    assert index.keep_in_memory(max_k=40)
    for k in (3, 40, 41):
        assert search_neighbor_ids(index, queries, k) == brute_force.neighbors(
            queries, corpus, k, metric
        )
    index.append(make_vector_df(spark, corpus[2:3], first_id=-1), "later")
    assert search_neighbor_ids(index, corpus[2:3], 1) == [[-1]]
    assert not VectorIndex.load(
        clone_session(spark, {limits.RESIDENT_BYTES.setting: 100}), folder
    ).keep_in_memory()


def test_cached_index_persists_partitions_until_append(spark, folder):
    corpus = make_skewed_vectors(100)
    index = VectorIndex.build(
        make_vector_df(spark, corpus), folder, IndexSettings(id_column="id")
    )
    vectors_df = index.points().listing(5).vectors
    assert index.keep_in_memory(max_k=5) and vectors_df.storageLevel.useMemory
    assert search_neighbor_ids(index, corpus[:3], 5) == brute_force.neighbors(
        corpus[:3], corpus, 5, "cosine"
    )
    index.append(make_vector_df(spark, corpus[2:3], first_id=-1), "later")
    assert not vectors_df.storageLevel.useMemory


def test_single_vector_search_returns_neighbors_and_rejects_invalid_queries(
    spark, folder
):
    corpus = make_skewed_vectors(100)
    index = VectorIndex.build(
        make_vector_df(spark, corpus), folder, IndexSettings(id_column="id")
    )
    (expected,) = brute_force.neighbors(corpus[2:3], corpus, 5, "cosine")
    assert [
        row.neighbor_id for row in sorted(index.search(corpus[2], 5).collect())
    ] == expected
    assert [
        row.id for row in sorted(index.most_similar(corpus[2], 5).collect())
    ] == expected
    for invalid_query in ([1.0], [float("nan")] * 16):
        with pytest.raises(ValueError, match="16 finite numbers"):
            index.most_similar(invalid_query)
