from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from oddspend import limits
from oddspend.operators.components import connected_components
from oddspend.operators.detectors.dbscan import dbscan
from oddspend.operators.detectors.scores import (
    DetectorSettings,
    detect_anomalies,
    neighbor_scores,
    score_distances,
)
from oddspend.operators.search.kmeans import partition_into_cells
from oddspend.session import clone_session
from tests import brute_force
from tests.building import make_skewed_vectors, make_points, make_df, make_word_vectors
from tests.comparing import collect_as_dict


def collect_in_id_order(df, column: str) -> list:
    return [value for _, value in sorted(collect_as_dict(df, "id", column).items())]


def make_unit_circle_vectors(degrees) -> np.ndarray:
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


def make_gaussian_with_outliers(count: int = 600) -> np.ndarray:
    """Return Gaussian samples with the first three rows replaced by outliers."""
    matrix = np.random.default_rng(5).standard_normal((count, 8)) * np.linspace(
        0.1, 0.4, 8
    )
    matrix[:3] = np.array([[1.2] * 8, [-1.2] * 8, [1.2, -1.2] * 4])
    return matrix


def test_flags_anomaly_only_when_mean_distance_exceeds_threshold(spark):
    df = make_df(
        spark,
        "id int, distances array<double>",
        enumerate([[0.25, 0.25], [0.5, 0.5], [0.5, 1.0], []]),
    )
    scored_df = score_distances(
        df, col("distances"), DetectorSettings(anomaly_threshold=0.5)
    )
    assert collect_in_id_order(scored_df, "anomaly_score") == [0.5, 1, 1, 1]
    assert collect_in_id_order(scored_df, "is_anomalous") == [False, False, True, True]


def test_early_termination_for_inliers_preserves_anomaly_flags(tight_spark):
    matrix = make_skewed_vectors(300)
    points = partition_into_cells(make_points(tight_spark, matrix), 20)
    scored_pdf = (
        detect_anomalies(points, points, DetectorSettings(probes=20))
        .toPandas()
        .sort_values("id")
    )
    exact = np.sort(brute_force.distances(matrix, matrix, "cosine"))[:, :10].mean(
        axis=1
    )
    assert scored_pdf["is_anomalous"].tolist() == (exact > 0.05).tolist()
    assert scored_pdf["avg_distance"][exact > 0.05].to_numpy() == pytest.approx(
        exact[exact > 0.05], abs=1e-6
    )


def test_connected_components_handles_long_chains_and_stars(any_spark):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [(0, *pair) for pair in zip(chain, chain[1:])] + [
        (0, 599, leaf) for leaf in range(500, 599)
    ]
    edges += [(1, 7, 3), (1, 3, 7), (1, 9, 9)]
    components_df = connected_components(
        make_df(any_spark, "graph int, source long, target long", edges)
    )
    expected = [(0, node, 0) for node in range(400)] + [
        (0, node, 500) for node in range(500, 600)
    ]
    assert sorted(components_df.collect()) == [*expected, (1, 3, 3), (1, 7, 3)]


@pytest.mark.parametrize(
    ("matrix", "radius"),
    [
        pytest.param(make_skewed_vectors(300), 0.3, id="groups"),
        pytest.param(
            make_unit_circle_vectors(np.random.default_rng(2).uniform(0, 360, 300)),
            0.001,
            id="chains",
        ),
        pytest.param(make_word_vectors(250), 0.45, id="sparse"),
    ],
)
def test_dbscan_matches_brute_force_across_tiles(tight_spark, matrix, radius):
    clusters_df = dbscan(
        make_points(tight_spark, matrix, sparse=(matrix == 0).mean() > 0.5), radius
    )
    assert collect_in_id_order(clusters_df, "cluster_no") == brute_force.dbscan(
        matrix, radius, 5
    )


def test_dbscan_border_point_does_not_merge_clusters(spark):
    matrix = make_unit_circle_vectors(
        [0, 0, 0, 0, 40, 80, 120, 160, 160, 160, 160, 270]
    )
    clusters_pdf = dbscan(make_points(spark, matrix)).toPandas().sort_values("id")
    assert clusters_pdf["cluster_no"].tolist() == [0] * 6 + [1] * 5 + [-1]
    assert clusters_pdf["point_kind"].tolist() == ["core"] * 5 + ["border"] + [
        "core"
    ] * 5 + ["noise"]


def test_probes_all_requested_cells_when_dense_cluster_exceeds_tile_size(spark):
    matrix = np.column_stack(
        [np.ones(3_000), np.random.default_rng(0).normal(0, 0.05, (3_000, 16))]
    )
    points = partition_into_cells(
        make_points(clone_session(spark, {limits.TILE_ROWS.setting: 2_999}), matrix)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact = np.sort(1 - unit_vectors @ unit_vectors.T, axis=1)[:, :10].mean(axis=1)
    errors = (
        np.array(collect_in_id_order(neighbor_scores(points, points), "avg_distance"))
        - exact
    )
    assert errors.min() > -1e-6 and np.mean(errors <= 0.005) > 0.99


@pytest.mark.parametrize(
    "setting", [{"measure": "other"}, {"neighbors": 0}, {"anomaly_threshold": 0}]
)
def test_rejects_invalid_detector_settings(setting):
    with pytest.raises(ValueError):
        DetectorSettings(**setting)
