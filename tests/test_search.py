from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from oddspend import limits
from oddspend.functions.matrices import from_matrix
from oddspend.operators.search.distances import METRICS, TileDistances
from oddspend.operators.search.joins import (
    knn_join,
    most_similar,
    radius_join,
    with_neighbors,
)
from oddspend.operators.search.kmeans import partition_into_cells, train_centres
from oddspend.operators.search.points import as_points, as_queries, infer_dimension
from oddspend.session import clone_session
from tests import brute_force
from tests.building import (
    make_skewed_vectors,
    make_points,
    make_df,
    make_vector_df,
    make_word_vectors,
)
from tests.comparing import collect_as_dict
from tests.sessions import TIGHT_LIMITS, get_shuffle_write_bytes

SEARCH_STRATEGIES = {
    "one tile": {},
    "all tiles": TIGHT_LIMITS | {limits.UNPRUNED_PAIRS.setting: 10**9},
    "broadcast queries": TIGHT_LIMITS | {limits.BROADCAST_QUERIES.setting: 1_000},
    "pruned tiles": TIGHT_LIMITS,
    "pieces of one tile": {limits.CHUNK_ROWS.setting: 25},
    "pruned pieces": TIGHT_LIMITS | {limits.CHUNK_ROWS.setting: 9},
}


def collect_neighbor_ids(df) -> list[list[int]]:
    return [ids for _, ids in sorted(collect_as_dict(df, "id", "hits.id").items())]


@pytest.mark.parametrize("metric", ["cosine", "squared_l2"])
@pytest.mark.parametrize("route", SEARCH_STRATEGIES)
def test_knn_join_matches_brute_force_for_every_strategy(spark, route, metric):
    session = clone_session(spark, SEARCH_STRATEGIES[route])
    corpus = make_skewed_vectors(300)
    query_vectors = make_skewed_vectors(90, seed=1)
    queries = as_queries(make_vector_df(session, query_vectors), 16)
    knn_pdf = (
        knn_join(queries, make_points(session, corpus), 7, metric)
        .toPandas()
        .sort_values(["id", "neighbor_rank"])
    )
    assert knn_pdf["neighbor_id"].to_numpy().reshape(
        -1, 7
    ).tolist() == brute_force.neighbors(query_vectors, corpus, 7, metric)
    expected_distances = brute_force.distances(query_vectors, corpus, metric)[
        knn_pdf["id"], knn_pdf["neighbor_id"]
    ]
    assert knn_pdf["distance"].to_numpy() == pytest.approx(expected_distances, abs=1e-9)


def test_exact_search_does_not_shuffle_vectors_once_per_tile(spark):
    session = clone_session(spark, SEARCH_STRATEGIES["all tiles"])
    matrix = np.random.default_rng(0).normal(size=(640, 512))
    points = make_points(session, matrix)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = collect_neighbor_ids(with_neighbors(points, points, 3))
    assert get_shuffle_write_bytes(spark) - bytes_before < 3 * matrix.nbytes
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert actual == np.argsort(-unit_vectors @ unit_vectors.T)[:, :3].tolist()


@pytest.mark.parametrize("k", [3, 40])
def test_sparse_search_is_exact_when_few_vectors_share_nonzero_indices(tight_spark, k):
    matrix = make_word_vectors(250)
    points = make_points(tight_spark, matrix, sparse=True)
    assert collect_neighbor_ids(
        with_neighbors(points, points, k)
    ) == brute_force.neighbors(matrix, matrix, k, "cosine")


def test_fallback_to_unpruned_search_is_exact(tight_spark):
    session = clone_session(tight_spark, {limits.PRUNED_PERCENT.setting: 0})
    matrix = make_word_vectors(100)
    points = make_points(session, matrix, sparse=True)
    assert collect_neighbor_ids(
        with_neighbors(points, points, 3)
    ) == brute_force.neighbors(matrix, matrix, 3, "cosine")


def test_exclude_self_keeps_duplicate_vectors_with_different_ids(spark):
    points = make_points(
        spark, np.array([[1, 0], [1, 0], [1, 0], [1, 0], [0, 1]], float)
    )
    neighbors_df = with_neighbors(points, points, 2, exclude_self=True)
    assert collect_neighbor_ids(neighbors_df) == [
        [1, 2],
        [0, 2],
        [0, 1],
        [0, 1],
        [0, 1],
    ]


def test_knn_join_returns_all_points_when_k_exceeds_corpus_size(spark):
    queries = as_queries(make_vector_df(spark, np.zeros((1, 2))), 2)
    corpus = np.array([[3.0, 4.0], [1.0, 0.0]])
    knn_df = knn_join(queries, make_points(spark, corpus), 10, "squared_l2")
    assert collect_as_dict(knn_df, "neighbor_rank", "neighbor_id", "distance") == {
        1: (1, 1.0),
        2: (0, 25.0),
    }


@pytest.mark.parametrize(
    ("route", "matrix", "metric", "radius"),
    [
        ("all tiles", make_skewed_vectors(300), "cosine", 0.3),
        ("pruned tiles", make_skewed_vectors(300), "cosine", 0.3),
        ("pruned tiles", make_skewed_vectors(300), "l2", 0.5),
        ("pruned pieces", make_skewed_vectors(300), "cosine", 0.3),
        ("pruned tiles", make_word_vectors(250), "cosine", 0.5),
    ],
)
def test_radius_join_returns_each_pair_of_distinct_vectors_once(
    spark, route, matrix, metric, radius
):
    points = make_points(
        clone_session(spark, SEARCH_STRATEGIES[route]),
        matrix,
        sparse=(matrix == 0).mean() > 0.5,
    )
    _, first_ids, counts = np.unique(
        matrix + 0.0, axis=0, return_index=True, return_counts=True
    )
    within_radius = brute_force.distances(matrix, matrix, metric) <= radius
    groups = sorted(zip(first_ids, counts))
    expected = [
        (a, b, m, n)
        for a, m in groups
        for b, n in groups
        if a <= b and within_radius[a, b]
    ]
    assert (
        sorted(row[:4] for row in radius_join(points, radius, metric).collect())
        == expected
    )


def test_probing_all_cells_is_exact_and_fewer_probes_never_underestimate_distance(
    tight_spark,
):
    matrix = make_skewed_vectors(300)
    points = partition_into_cells(make_points(tight_spark, matrix), 8, "l2")
    exhaustive_df = with_neighbors(points, points, 5, "l2", probes=8)
    assert collect_neighbor_ids(exhaustive_df) == brute_force.neighbors(
        matrix, matrix, 5, "l2"
    )
    ann_pdf = knn_join(points, points, 5, "l2", probes=1).toPandas()
    exact_distances = np.sort(brute_force.distances(matrix, matrix, "l2"))[
        ann_pdf["id"], ann_pdf["neighbor_rank"] - 1
    ]
    assert (ann_pdf["distance"] >= exact_distances - 1e-9).all()


def test_centroids_are_independent_of_partitioning(spark, tight_spark):
    matrix = make_skewed_vectors(300)
    repartitioned = as_points(
        make_vector_df(tight_spark, matrix).repartition(5), "id", 16
    )
    assert np.array_equal(
        train_centres(make_points(spark, matrix), 12), train_centres(repartitioned, 12)
    )


def test_most_similar_matches_brute_force_for_single_vector(spark):
    matrix = make_skewed_vectors(100)
    neighbors = most_similar(
        make_vector_df(spark, matrix), matrix[2].tolist(), 5, "id"
    ).collect()
    assert [row.id for row in neighbors] == brute_force.neighbors(
        matrix[2:3], matrix, 5, "cosine"
    )[0]


def test_as_points_drops_invalid_vectors_and_duplicate_rows(spark):
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [0.0, 0.0])]
    invalid = [
        (4, None),
        (5, []),
        (6, [1.0]),
        (7, [1.0, None]),
        (8, [1.0, float("nan")]),
        (9, [-float("inf"), 1.0]),
    ]
    df = make_df(spark, "id long, embedding array<float>", valid + invalid)
    points = as_points(df, "id", infer_dimension(df))
    assert (points.count, points.distinct) == (3, 2)
    assert collect_as_dict(points.vectors, "weight", "ids") == {2: [1, 2], 1: [3]}


def test_knn_join_rejects_unknown_metric_and_zero_k(spark):
    points = make_points(spark, np.eye(2))
    with pytest.raises(ValueError, match="Unknown metric"):
        knn_join(points, points, metric="manhattan")
    with pytest.raises(ValueError, match="at least 1"):
        knn_join(points, points, k=0)


@settings(deadline=None)
@given(
    matrix=arrays(
        np.float64,
        st.tuples(st.integers(1, 12), st.integers(1, 6)),
        elements=st.integers(-3, 3),
    ),
    offset=st.sampled_from([0, 2**20]),
    scale=st.sampled_from([2.0**-40, 1, 2.0**70]),
    metric=st.sampled_from(METRICS),
)
def test_prefilter_keeps_pairs_exactly_on_radius_boundary(
    matrix, offset, scale, metric
):
    matrix = (matrix + offset) * scale
    distances = brute_force.distances(matrix, matrix, metric)
    table = pa.table({"embedding": from_matrix(matrix)})
    radius = distances[0, -1]
    ((rows, columns, _),) = TileDistances(table, table, metric).within([radius])
    assert np.array_equal([rows, columns], np.nonzero(distances <= radius))


def test_kmeans_seeds_many_centroids_by_region_and_enforces_broadcast_limit(spark):
    grid = np.indices((20, 30)).reshape(2, -1).T
    matrix = np.repeat(grid, 4, axis=0) + np.random.default_rng(0).normal(
        0, 0.01, (2_400, 2)
    )
    (centroids,) = train_centres(make_points(spark, matrix), 600)
    assert (
        centroids.shape == (600, 2) and len(np.unique(centroids.round(), axis=0)) > 540
    )
    with pytest.raises(ValueError, match="broadcastCentres"):
        train_centres(
            make_points(
                clone_session(spark, {limits.BROADCAST_CENTROIDS.setting: 40}), matrix
            )
        )
