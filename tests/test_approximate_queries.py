"""Check that approximate and randomized queries stay within their error bounds on the sample tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from oddspend.queries import detection, detection_sql, features, features_sql, search
from tests import brute_force
from tests.comparing import run_sql


def load_valid_vectors(data_dir: str, table: str, id_column: str) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .drop_duplicates(id_column)
        .set_index(id_column)
    )
    vectors = pdf["embedding"].dropna().sort_index()
    vectors = vectors[
        vectors.map(lambda vector: len(vector) == 384 and np.isfinite(vector).all())
    ]
    return pd.DataFrame(np.stack(vectors).astype(float), vectors.index)


@pytest.fixture(scope="module")
def run(spark, medium_tables):
    return (
        lambda query, *key_cols: query(spark, medium_tables)
        .toPandas()
        .set_index(list(key_cols))
        .sort_index()
    )


@pytest.fixture(scope="module")
def exact(medium_tables):
    return (
        lambda sql, *key_cols: run_sql(sql, medium_tables)
        .to_pandas()
        .set_index(list(key_cols))
        .sort_index()
    )


@pytest.fixture(scope="module")
def stored(medium_tables) -> pd.DataFrame:
    return load_valid_vectors(medium_tables, "txn_vectors", "transaction_id")


@pytest.fixture(scope="module")
def new(medium_tables) -> pd.DataFrame:
    return load_valid_vectors(medium_tables, "inbox_vectors", "arrival_no")


@pytest.mark.parametrize(
    ("query", "ranked_by", "allowance", "share"),
    [
        (search.knn_ivf, "squared_distance", 1e-9, 0.9),
        (search.knn_pq, "approx_distance", 0.15, 0.8),
    ],
)
def test_ann_search_meets_recall_target(
    run, stored, new, query, ranked_by, allowance, share
):
    actual = run(query, "arrival_no", "neighbor_rank").reset_index()
    distances = brute_force.distances(new.to_numpy(), stored.to_numpy(), "squared_l2")
    query_idx = new.index.get_indexer(actual["arrival_no"])
    neighbor_idx = stored.index.get_indexer(actual["neighbor_id"])
    assert actual["squared_distance"].to_numpy() == pytest.approx(
        distances[query_idx, neighbor_idx]
    )
    assert not actual.duplicated(["arrival_no", "neighbor_id"]).any()
    assert actual.equals(actual.sort_values(["arrival_no", ranked_by, "neighbor_id"]))
    assert (
        actual["squared_distance"] <= np.sort(distances)[query_idx, 9] + allowance
    ).sum() >= share * 10 * len(new)


def test_recall_and_scanned_fraction_increase_with_probe_count(run, new):
    metrics = run(search.ann_recall_by_probes, "probes")
    assert (
        metrics["recall"].is_monotonic_increasing
        and metrics["scanned_share"].is_monotonic_increasing
    )
    assert metrics["recall"][10] >= 0.9 and metrics["scanned_share"][10] < 0.5
    assert metrics.loc[100].tolist() == [len(new), 1, 1]


def test_most_ivf_cells_are_populated_and_centroids_converge(run, stored, new):
    assignments = run(search.train_cell_index, "origin", "vector_id")
    cells = assignments.loc["stored"]["cell"]
    distances = assignments.loc["stored"]["squared_distance"]
    assert cells.nunique() >= 80 and len(assignments.loc["added"]) == len(new)
    distortion_after_update = (
        ((stored - stored.groupby(cells).transform("mean")) ** 2).sum(axis=1).mean()
    )
    assert distances.mean() - distortion_after_update <= 0.05 * distances.mean()


def test_approximate_neighbor_scores_never_underestimate_and_rarely_overestimate(
    run, exact
):
    actual = run(detection.neighbor_scores_approx, "transaction_id")
    expected = exact(detection_sql.ENSEMBLE_SCORES, "transaction_id")
    error = actual["avg_distance"] - expected["avg_distance"]
    assert error.min() >= -1e-6 and (error <= 0.005).mean() >= 0.95
    assert (actual["is_anomalous"] == expected["is_anomalous"]).mean() >= 0.98


def test_approximate_end_to_end_detection_misses_no_alerts_and_adds_few(run, exact):
    actual = run(detection.end_to_end_detection_approx, "transaction_id")
    expected = exact(detection_sql.END_TO_END_DETECTION, "transaction_id")
    assert (actual["avg_distance"] - expected["avg_distance"]).min() >= -1e-6
    assert (
        actual["alert_id"].fillna("") == expected["alert_id"].fillna("")
    ).mean() >= 0.98


def test_approximate_dbscan_preserves_all_noise_points(run, stored):
    actual = run(detection.dbscan_approx, "transaction_id")
    expected = np.array(brute_force.dbscan(stored.to_numpy(), 0.3, 5))
    assert actual["is_noise"][expected == -1].all()
    assert actual["is_noise"][expected != -1].sum() <= math.ceil(0.01 * len(stored))
    assert (
        brute_force.adjusted_rand_index(
            actual["cluster_no"].tolist(), expected.tolist()
        )
        >= 0.95
    )


def test_registered_forest_scores_are_consistent_with_trained_forest(
    run, stored, new, medium_tables
):
    train_scores = run(detection.isolation_forest_scores, "transaction_id")
    inference_scores = run(detection.score_with_registered_forest, "arrival_no")
    expected = brute_force.isolation_scores(stored.to_numpy(), np.vstack([stored, new]))
    assert (
        np.mean(
            np.abs(
                np.r_[
                    train_scores["isolation_score"], inference_scores["isolation_score"]
                ]
                - expected
            )
            <= 0.05
        )
        >= 0.95
    )
    assert inference_scores["threshold"].to_numpy() == pytest.approx(
        train_scores["isolation_score"].quantile(0.99)
    )
    is_prior_version = (
        pd.read_parquet(f"{medium_tables}/model_registrations.parquet")["model_id"]
        == "vector_forest"
    )
    assert set(inference_scores["model_version"]) == {f"v{is_prior_version.sum() + 1}"}


def test_forest_on_features_agrees_with_larger_reference_forest(run, exact):
    feature_cols = [
        "amount",
        "day_of_week",
        "hour",
        "time_since_prev_tx",
        "amount_zscore",
        "merchant_frequency",
    ]
    matrix = exact(features_sql.PREPROCESS_TRANSACTIONS, "transaction_id")[
        feature_cols
    ].to_numpy()
    actual = run(detection.forest_on_features, "transaction_id")
    assert (
        np.abs(actual["isolation_score"] - brute_force.isolation_scores(matrix, matrix))
        <= 0.05
    ).mean() >= 0.95
    assert 0 < actual["is_anomalous"].sum() <= math.ceil(0.01 * len(matrix))


def test_one_class_svm_ranking_correlates_with_exact_solution(run, stored):
    actual = run(detection.one_class_svm_scores, "transaction_id")
    expected = brute_force.one_class_scores(stored.to_numpy(), nu=0.01)
    assert brute_force.rank_correlation(actual["anomaly_score"], expected) >= 0.9
    assert 0 < actual["is_anomalous"].mean() <= 0.02


def test_approximate_imputation_values_are_within_tolerance(run, medium_tables):
    actual = run(features.fill_values_approx, "column_name")
    history = pd.read_parquet(f"{medium_tables}/txn_history.parquet")
    amounts = history["amount"][np.isfinite(history["amount"])]
    median = actual["fill_number"]["amount"]
    assert max((amounts < median).mean(), (amounts > median).mean()) <= 0.501
    for column, mode in actual["fill_text"].drop("amount").items():
        counts = history[column].value_counts()
        assert counts[mode] >= counts.max() - 0.001 * counts.sum()
        assert actual["present_count"][column] == counts.sum()
