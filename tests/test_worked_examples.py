"""Query tests on small synthetic tables with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from oddspend.queries import detection, features, intake, search, streams
from oddspend.sources.run_log import RunLog
from oddspend.sources.table import Table
from tests.awkward_tables import NAN, write_tables
from tests.building import START


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of Monday, 1 January 2024."""
    return START + timedelta(hours=hours)


def vector(*leading: float) -> list[float]:
    return [*leading, *[0.0] * (384 - len(leading))]


def make_alert_entry(
    entry_no,
    alert_id,
    hours,
    transaction_id,
    customer_id,
    merchant_id,
    score,
    status,
    neighbors=None,
    distance=None,
) -> tuple:
    evidence = neighbors, None, distance
    return (
        entry_no,
        alert_id,
        at(hours),
        transaction_id,
        customer_id,
        1.0,
        merchant_id,
        "",
        score,
        "",
        status,
        evidence,
    )


def assert_rows(actual_df, expected) -> None:
    def normalize(rows) -> list[tuple]:
        rounded_rows = [
            [
                round(value, 6) + 0.0 if type(value) in (int, float) else value
                for value in row
            ]
            for row in rows
        ]
        return sorted(map(tuple, rounded_rows), key=repr)

    assert normalize(actual_df.collect()) == normalize(expected)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> str:
    history = [
        ("T1", "ann", "bakery", at(0), 10.0, "bread", "food", False),
        ("T2", "ann", "bakery", at(0.5), 20.0, "cake", "food", None),
        ("T3", "ann", "garage", at(0.75), 30.0, "fuel", "car", True),
        ("T3", "ann", "garage", at(0.75), 30.0, "fuel", "car", True),
        ("T4", "ann", "bakery", at(26), NAN, "buns", "food", True),
        ("T5", "bob", "garage", at(24 * 31), 5.0, "wash", "car", True),
    ]
    inbox = [
        (
            1,
            at(0),
            "monday",
            "N1",
            "ann",
            "bakery",
            "2025-1-3 9:5:0",
            70.0,
            "wedding cake",
        ),
        (2, at(0), "monday", "N2", "ann", "casino", "2025-02-30 00:00:00", 1.0, "bet"),
        (3, at(0), "tuesday", "N1", "ann", "casino", "2025-01-03 09:05:00", -1.0, None),
        (4, at(0), "tuesday", "N3", "bob", None, None, 0.0, "valet"),
    ]
    alert_log = [
        make_alert_entry(
            1,
            "A",
            2.75,
            "T3",
            "ann",
            "garage",
            0.8,
            "new",
            ["gone", "T3", "T3", "T4", "T1"],
            0.2,
        ),
        make_alert_entry(2, "A", 3, "T3", "ann", "garage", 1.0, "resolved", [], 0.9),
        make_alert_entry(
            3, "B", 4, "T4", "ann", "bakery", 0.9, "investigating", None, 0.5
        ),
        make_alert_entry(4, "C", 36, "T4", "ann", "garage", 0.79, "false_positive"),
        make_alert_entry(5, "D", 5, "T1", "bob", None, 0.95, "new", None, NAN),
    ]
    updates = [
        (1, "A", "resolved", None, at(9)),
        (2, "A", "new", None, at(8)),
        (3, "B", "Resolved", None, at(9)),
    ]
    tables = {
        "txn_history": history,
        "txn_inbox": inbox,
        "txn_vectors": [("T1", [3.0, 4.0]), ("T2", []), ("T3", [NAN]), ("X", None)],
        "alert_log": alert_log,
        "alert_updates": updates,
        # The card and account numbers are fake.
        "account_records": [("ann", "12345678", None, None, "987", None)],
    }
    return write_tables(tmp_path_factory.mktemp("ledger"), tables)


@pytest.fixture(scope="module")
def compass(spark, tmp_path_factory) -> str:
    """Write ten identical vectors, ``F`` at cosine distance 0.2, and an orthogonal ``N``. ``E0`` and ``F`` are fraud."""
    vectors = {
        **{f"E{n}": vector(1) for n in range(10)},
        "F": vector(4, 3),
        "N": vector(0, 0, 1),
    }
    labels = dict.fromkeys(vectors, False) | {"E0": True, "E9": None, "F": True}
    history = [
        (txn_id, txn_id[0], "shop", None, None, None, txn_id[-1], labels[txn_id])
        for txn_id in vectors
    ]
    return write_tables(
        tmp_path_factory.mktemp("compass"),
        {"txn_vectors": [*vectors.items()], "txn_history": history},
    )


@pytest.fixture(scope="module")
def statements(spark, tmp_path_factory) -> str:
    """Write ten "weekly basket" transactions in January, then one more, nine "yacht" and two "gold" in February."""
    history_descriptions = (
        ["weekly basket"] * 11 + ["yacht"] * 9 + ["gold bars", "gold coins"]
    )
    history = [
        (
            f"T{n:02d}",
            "ann",
            "shop",
            at(0 if n < 10 else 800),
            1.0,
            text,
            None,
            text == "gold bars",
        )
        for n, text in enumerate(history_descriptions)
    ]
    inbox_descriptions = ["yacht", "gold bars", "gold coins", None, "weekly basket"]
    tables = {
        "txn_history": history,
        "txn_inbox": [
            (n, at(9000 + n), "file", f"N{n}", "ann", "shop", "?", 1.0, text)
            for n, text in enumerate(inbox_descriptions)
        ],
        "alert_log": [
            make_alert_entry(
                n, f"A{n}", 900, f"T{n}", "ann", "shop", 1.0, "false_positive"
            )
            for n in (20, 21)
        ],
        "alert_updates": [(1, "A20", "resolved", None, at(901))],
        "run_metrics": [(7, START, 1.0)] * 2,
    }
    return write_tables(tmp_path_factory.mktemp("statements"), tables)


def test_amount_bins(spark, ledger):
    # The bin boundaries are 5, 5, 10, 10, 10, 20, 20, 30 and 30.
    assert_rows(
        features.amount_bins(spark, ledger),
        [("T5", 0), ("T1", 2), ("T2", 5), ("T3", 7), ("T4", None)],
    )


def test_amount_outliers(spark, ledger):
    expected = [
        ("N1", 5, True, False, False),
        ("N2", -1.9, False, True, True),
        ("N3", None, False, False, False),
    ]
    assert_rows(features.amount_outliers(spark, ledger), expected)


def test_fraud_by_weekday_hour(spark, ledger):
    expected = [(0, 0, 3, 1, 0.5, 0.375), (1, 2, 1, 1, 1, 25.25), (3, 0, 1, 1, 1, None)]
    assert_rows(features.fraud_by_weekday_hour(spark, ledger), expected)


def test_category_sequences(spark, ledger):
    expected = [("food", "food", "car", 1, 1, 1), ("food", "car", "food", 1, 1, 1)]
    assert_rows(features.category_sequences(spark, ledger), expected)


def test_remaining_quota(spark, tmp_path):
    txn_hours = [0] * 60 + [0.5] * 50 + [1.25] * 10
    data_dir = write_tables(
        tmp_path,
        {
            "txn_history": [
                (f"T{n}", "ann", "", at(hours)) for n, hours in enumerate(txn_hours)
            ]
        },
    )
    expected = [
        ("ann", at(0), 60, 0, 40),
        ("ann", at(1), 100, 10, 0),
        ("ann", at(2), 10, 0, 90),
    ]
    assert_rows(features.remaining_quota(spark, data_dir), expected)


def test_validation_by_file(spark, ledger):
    failed_rules = {
        "monday": ["description_length", "date_format"],
        "tuesday": ["id_unique", "amount_range", "description_not_null", "date_format"],
    }
    rates_df = intake.validation_by_file(spark, ledger)
    assert rates_df.count() == 12
    assert_rows(
        rates_df.filter("failure_count > 0"),
        [
            (file_name, rule, 2, 1, 0.5)
            for file_name in failed_rules
            for rule in failed_rules[file_name]
        ],
    )


def test_reattach_embeddings(spark, ledger):
    expected = [
        ("T1", "attached", "bread", 2, 5),
        ("T2", "attached", "cake", 0, None),
        ("T3", "attached", "fuel", 1, None),
        ("T4", "no_vector", "buns", None, None),
        ("T5", "no_vector", "wash", None, None),
        ("X", "no_transaction", None, None, None),
    ]
    assert_rows(search.reattach_embeddings(spark, ledger), expected)


def test_cluster_profile(spark, compass):
    assert_rows(
        detection.cluster_profile(spark, compass),
        [(0, 11, 2, 1, 2, "0"), (-1, 1, 1, 1, 0, "N")],
    )


def test_dbscan_radius_sweep(spark, compass):
    expected = [
        (1, 1, 10, 0, 2),
        *((radius_tenths, 1, 11, 0, 1) for radius_tenths in (2, 3, 4)),
    ]
    assert_rows(detection.dbscan_radius_sweep(spark, compass), expected)


def test_neighbor_scores_similarity_rule(spark, compass):
    expected = [
        *((f"E{n}", 1, 1, True) for n in range(10)),
        ("F", 0.82, 82 / 95, False),
        ("N", 0.1, 10 / 95, False),
    ]
    assert_rows(detection.neighbor_scores_similarity_rule(spark, compass), expected)


def test_refresh_detection(spark, statements):
    refreshed_df = detection.refresh_detection(spark, statements).drop("anomaly_score")
    expected = [
        ("T00", 0, 0, False, "kept", None),
        ("T11", 0.1, 0, False, "cleared", "alert_1736899200_T11"),
        ("T20", 0.85, 0.7, True, "kept", "alert_1736899200_T20"),
        ("N0", None, 0, False, "new", None),
        ("N1", None, 0.7, True, "new", "alert_1736985600_N1"),
    ]
    assert_rows(
        refreshed_df.filter(
            refreshed_df.transaction_id.isin([row[0] for row in expected])
        ),
        expected,
    )


def test_search_index_by_text(spark, statements, folder):
    results_df = search.search_index_by_text(spark, statements, "COINS, gold!")
    ranked_df = results_df.select("neighbor_rank", "transaction_id", "similarity")
    assert_rows(
        ranked_df,
        [(1, "T21", 1), (2, "T20", 0.5), *((3 + n, f"T0{n}", 0) for n in range(8))],
    )
    with pytest.raises(FileNotFoundError):
        search.search_index_by_text(spark, statements, index_path=folder)


def test_monitored_scoring(spark, statements, folder):
    totals_df = streams.monitored_scoring(spark, statements, folder)
    assert_rows(
        totals_df.select(totals_df.columns[:5]),
        [("batch", 1, 5, 4, 4), ("stream", 2, 5, 4, 4)],
    )
    assert (
        totals_df.filter(
            "total_time >= preprocessing_time + embedding_time + detection_time"
        ).count()
        == 2
    )
    run_metrics_df = (
        RunLog(spark, f"{folder}/run_metrics")
        .read()
        .selectExpr("run_id", "disk_usage_percent > 0")
    )
    assert_rows(run_metrics_df, [(7, None)] * 2 + [(n, True) for n in (8, 9, 10)])
