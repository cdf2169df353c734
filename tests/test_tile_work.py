"""Tests for the comparison counts and memory usage of search tasks. All vectors are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, lpad
from pyspark.sql.types import StructType

from oddspend import limits
from oddspend.functions.matrices import from_matrix, pack, sparse_vectors, vector_norms
from oddspend.operators import components
from oddspend.operators.detectors import dbscan
from oddspend.operators.search import bunches, distances, routing, selection, tiles
from oddspend.operators.search.tiles import LOCALITY, compare_in_tiles
from oddspend.session import clone_session
from tests import brute_force
from tests.building import make_skewed_vectors, make_points
from tests.test_footprint import measure_peak_memory

SMALL_PIECES = {limits.TILE_ROWS.setting: 200, limits.CHUNK_ROWS.setting: 200}


def make_clustered_vectors(
    num_clusters: int, cluster_size: int, dimension: int = 64, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(num_clusters, dimension)), cluster_size, axis=0
    )
    return (centroids + rng.normal(0, 0.1, centroids.shape)).astype(np.float32)


def make_overlapping_sparse_vectors(count: int, dimension: int = 384) -> pa.Array:
    """Return sparse vectors that all share a nonzero first element."""
    col_indices = np.column_stack(
        [np.zeros(count, int), 1 + np.arange(count) % (dimension - 1)]
    ).ravel()
    return sparse_vectors(
        (count, dimension),
        np.repeat(np.arange(count), 2),
        col_indices,
        np.ones(2 * count),
    )


def make_tile_input(vectors: np.ndarray | pa.Array, first_id: int = 0) -> pa.Table:
    ids = np.arange(len(vectors)) + first_id
    packed = pack(from_matrix(vectors) if isinstance(vectors, np.ndarray) else vectors)
    return pa.table(
        {
            "embedding": packed,
            "ids": from_matrix(ids[:, None]),
            "weight": np.ones_like(ids),
        }
    )


def test_chunks_without_candidates_skip_pairwise_comparison(spark):
    def count_pairs(left, right):
        yield pa.table({"pairs": [len(left) * len(right)]})

    matrix = np.vstack(
        [make_clustered_vectors(4, 50), make_clustered_vectors(1_000, 1, seed=1)]
    )
    points = make_points(clone_session(spark, SMALL_PIECES), matrix)
    schema = StructType().add("pairs", "long")
    pair_counts_df = routing.compare_with_each_other(
        points, 0.3, "cosine", count_pairs, schema
    )
    assert pair_counts_df.groupBy().sum().first()[0] < len(matrix) ** 2 / 4


@pytest.mark.parametrize("radius", [0.0, 0.01, 0.3, 0.7, 1.0, 1.5, 2.0])
@pytest.mark.parametrize("dimension", [2, 4, 16])
def test_candidate_pruning_keeps_all_pairs_within_radius(radius, dimension):
    def count_pairs_within_radius(left, right):
        left_ids, right_ids = (
            np.ravel(side["ids"].to_pylist()) for side in (left, right)
        )
        yield within_radius[np.ix_(left_ids, right_ids)].sum()

    matrices = make_skewed_vectors(300, dimension), make_skewed_vectors(
        200, dimension, seed=1
    )
    within_radius = brute_force.distances(*matrices, "cosine") <= radius
    chunks = (bunches.with_bunches(make_tile_input(matrix)) for matrix in matrices)
    assert (
        sum(bunches.among_partners(*chunks, count_pairs_within_radius, radius))
        == within_radius.sum()
    )


def test_chunks_preserve_pivot_locality(spark, monkeypatch):
    def count_pivots_per_chunk(routes, *_):
        def count_pivots(left, right):
            yield pa.table(
                {"pivots": [len(side[LOCALITY].unique()) for side in (left, right)]}
            )

        return compare_in_tiles(
            routes, count_pivots, StructType().add("pivots", "long")
        )

    monkeypatch.setattr(routing, "compare_in_tiles", count_pivots_per_chunk)
    monkeypatch.setattr("oddspend.operators.search.rings._MIN_BLOCKS", 6)
    settings = {
        limits.UNPRUNED_PAIRS.setting: 0,
        limits.TILE_ROWS.setting: 400,
        limits.CHUNK_ROWS.setting: 60,
    }
    points = make_points(clone_session(spark, settings), make_clustered_vectors(60, 24))
    assert (
        routing.compare_with_each_other(points, 1.5, "cosine", None, None)
        .groupBy()
        .avg()
        .first()[0]
        < 6
    )


def test_ranking_tied_neighbors_uses_bounded_memory():
    queries = make_tile_input(np.ones((256, 4))).select(["embedding"])
    corpus = make_tile_input(np.ones((8_192, 4)))
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                selection.nearest_in_tile(queries, corpus, 2, "cosine")
            )
        )
        < 40e6
    )
    assert [[hit["id"] for hit in hits] for hits in results[0]["hits"].to_pylist()] == [
        [0, 1]
    ] * 256


def test_linking_dense_cluster_uses_bounded_memory():
    left = make_tile_input(np.ones((256, 4))).append_column("both_ways", [[True] * 256])
    right = make_tile_input(np.ones((8_192, 4)))
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(dbscan._summarise_tile(left, right, [0.3], 5))
        )
        < 40e6
    )
    assert sum(results[0]["found"].to_pylist()) == 2 * 256 * 8_192


def test_task_does_not_load_all_tile_queries_into_memory(spark, monkeypatch):
    def report_allocated_bytes(queries, corpus):
        yield pa.table(
            {
                "pairs": [len(queries) * len(corpus)],
                "bytes": [pa.total_allocated_bytes()],
            }
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    session = clone_session(
        spark,
        {
            limits.CHUNK_ROWS.setting: 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
        },
    )
    df = session.range(20_000).withColumn(
        "embedding", lpad(col("id").cast("string"), 1_000, "0")
    )
    queries_df = df.withColumn(tiles.VISITS, lit([0]))
    corpus_df = df.filter("id < 9").withColumn(tiles.BLOCK, lit(0))
    routes = tiles.Routes(queries_df, corpus_df, np.array([20_000]), np.array([9]))
    stats = tiles.compare_in_tiles(
        routes,
        report_allocated_bytes,
        StructType().add("pairs", "long").add("bytes", "long"),
    ).rows.toPandas()
    assert stats["pairs"].sum() == 9 * 20_000 and stats["bytes"].max() < 10e6


def test_full_distances_are_computed_only_for_queries_whose_hits_can_improve(
    monkeypatch,
):
    def spy_tile_distances(queries, *args):
        query_counts.append(len(queries))
        return distances.TileDistances(queries, *args)

    clustered = make_clustered_vectors(40, 5, 384)
    query_counts = []
    next_corpus = np.vstack(
        [make_clustered_vectors(300, 1, 384, seed=1), 2 * clustered[100:110]]
    )
    queries = make_tile_input(clustered).select(["embedding"])
    (first_pass,) = selection.nearest_in_tile(
        queries, make_tile_input(clustered, len(next_corpus)), 3, "cosine"
    )
    monkeypatch.setattr(selection, "TileDistances", spy_tile_distances)
    (second_pass,) = selection.nearest_in_tile(
        queries.append_column("hits", first_pass["hits"]),
        make_tile_input(next_corpus),
        3,
        "cosine",
    )
    expected = brute_force.neighbors(
        clustered, np.vstack([next_corpus, clustered]), 3, "cosine"
    )
    assert [
        [hit["id"] for hit in hits] for hits in second_pass["hits"].to_pylist()
    ] == expected
    assert query_counts == [10]


def test_sparse_centroid_distances_use_bounded_memory():
    vectors = pack(make_overlapping_sparse_vectors(10_000))
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                distances._column_distances(vectors[1:], vectors[:-1], "cosine")
            )
        )
        < 20e6
    )
    assert results == [0.5] * 9_999


def test_sparse_vector_norms_use_bounded_memory():
    vectors = pack(make_overlapping_sparse_vectors(10_000))
    norms = []
    assert measure_peak_memory(lambda: norms.extend(vector_norms(vectors))) < 10e6
    assert norms == [np.sqrt(2)] * 10_000


def test_counting_neighbors_within_radius_uses_bounded_memory():
    queries = make_tile_input(make_overlapping_sparse_vectors(16_384)).select(
        ["embedding"]
    )
    corpus = make_tile_input(make_overlapping_sparse_vectors(383))
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                selection.counts_in_tile(queries, corpus, 0.2, "cosine")
            )
        )
        < 25e6
    )
    assert results[0]["count"].to_pylist() == [1] * 16_384


def test_sparse_index_search_avoids_dense_float64_copy():
    queries = make_tile_input(make_overlapping_sparse_vectors(16)).select(["embedding"])
    corpus = make_tile_input(make_overlapping_sparse_vectors(10_000))
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                selection.nearest_in_tile(queries, corpus, 28, "cosine")
            )
        )
        < 8 * 384 * 10_000
    )
    expected = [(i, 0) for i in range(0, 10_000, 383)] + [(1, 0.5)]
    assert [
        (hit["id"], hit["distance"]) for hit in results[0]["hits"][0].as_py()
    ] == expected


def test_connected_component_labeling_uses_bounded_memory():
    node_ids = pa.array([f"{i:0200d}" for i in range(100_000)])
    edges = pa.record_batch(
        {
            "graph": np.zeros(50_000, np.int32),
            "source": node_ids[:50_000],
            "target": node_ids[50_000:],
        }
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    component_by_node = {}
    for batch in components._compute_components_locally(iter([edges])):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        component_by_node.update(
            zip(
                *(
                    map(int, batch[column].to_pylist())
                    for column in ("node", "component")
                )
            )
        )
    assert component_by_node == {i: i % 50_000 for i in range(100_000)}
    assert max(allocated_bytes) < 1.5 * node_ids.nbytes
