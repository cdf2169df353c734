from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import create_map, lit

from oddspend.operators import velocity
from oddspend.operators.imputation import approximate_fill_values, impute_missing
from oddspend.plans.preprocessing import preprocess, with_features
from oddspend.sources import schemas
from tests import brute_force
from tests.building import START, make_df
from tests.comparing import collect_as_dict

FEATURES = (
    "day_of_week",
    "time_since_prev_tx",
    "customer_std_amount",
    "amount_zscore",
    "merchant_frequency",
)
EVENTS_SCHEMA = "transaction_id string, customer_id string, txn_date timestamp_ntz"


@pytest.fixture
def transactions(spark):
    rows = [
        ("a1", "A", "m1", datetime(2024, 1, 5, 10), 10.0, "Tea for two"),
        ("a2", "A", "m1", datetime(2024, 1, 6, 10, 30), 20.0, "Tea for two"),
        ("a2", "A", "m1", datetime(2024, 1, 6, 10, 30), 20.0, "Tea for two"),
        ("a3", "A", "m2", datetime(2024, 1, 6, 12), 30.0, None),
        ("b1", "B", "m1", datetime(2024, 1, 7), 5.0, "Bread"),
        ("b2", "B", "m1", datetime(2024, 1, 7), 5.0, "Bread"),
        ("c1", "C", "m3", datetime(2024, 1, 8, 23), 99.0, "Fuel"),
    ]
    return make_df(spark, schemas.TRANSACTIONS, rows)


def test_with_features_computes_expected_values(transactions):
    assert collect_as_dict(
        with_features(transactions), "transaction_id", *FEATURES
    ) == {
        "a1": (4, None, 10, -1, 2),
        "a2": (5, 24.5, 10, 0, 2),
        "a3": (5, 1.5, 10, 1, 1),
        "b1": (6, None, 0, 0, 2),
        "b2": (6, 0, 0, 0, 2),
        "c1": (0, None, None, None, 1),
    }


def test_preprocess_imputes_missing_values_after_computing_features(transactions):
    tagged_df = transactions.withColumn("tags", create_map(lit("id"), "transaction_id"))
    processed = {
        row.transaction_id: row for row in preprocess(tagged_df, ["for"]).collect()
    }
    assert tuple(processed["c1"][name] for name in FEATURES) == (0, 1.5, 10, 0, 1)
    assert (processed["a3"].description, processed["a3"].cleaned_description) == (
        "Bread",
        "",
    )
    assert (processed["a1"].cleaned_description, processed["a1"].category) == (
        "tea two",
        None,
    )
    assert processed["a1"].tags == {"id": "a1"}


def test_preprocess_reports_missing_columns(transactions):
    with pytest.raises(ValueError, match="merchant_id, amount"):
        preprocess(transactions.drop("amount", "merchant_id"))


def test_imputation_uses_median_or_smallest_mode_and_skips_ids(spark):
    rows = [
        ("x", 1.0, "b", None),
        (None, float("nan"), None, None),
        ("y", 4.0, "a", None),
    ]
    df = make_df(
        spark, "transaction_id string, number double, text string, void int", rows
    )
    assert impute_missing(df, count_as="filled").collect()[1] == (
        None,
        2.5,
        "a",
        None,
        2,
    )


def test_approximate_imputation_stays_within_error_bound(tight_spark):
    df = tight_spark.range(0, 6_000, 1, 4).selectExpr(
        "if(id % 10 = 0, double('nan'), id) as number",
        "case when id % 7 = 0 then 'common' when id % 10 > 0 then string(id) end as text",
        "string(null) as void",
    )
    column_stats = {
        row.column_name: row
        for row in approximate_fill_values(df, error=0.05).collect()
    }
    assert column_stats["number"][1:4] == (600, 5_400, pytest.approx(3_000, abs=300))
    assert column_stats["text"][1:] == (514, 5_486, None, "common")
    assert column_stats["void"][1:] == (6_000, 0, None, None)
    assert impute_missing(df, approximate=True).collect()[10] == (
        pytest.approx(3_000, abs=6),
        "common",
        None,
    )


def test_velocity_window_is_inclusive_and_rejections_consume_no_quota(spark):
    limit = velocity.VelocityLimit(2, 10)
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            (f"t{sec}", "A", START + timedelta(seconds=sec))
            for sec in (0, 1, 2, 10, 11, 30)
        ],
    )
    decisions_df = velocity.with_remaining_quota(
        velocity.decide_admissions(events, limit), limit
    )
    assert collect_as_dict(decisions_df, "transaction_id", "admitted", "remaining") == {
        "t0": (True, 1),
        "t1": (True, 0),
        "t2": (False, 0),
        "t10": (False, 0),
        "t11": (True, 0),
        "t30": (True, 1),
    }


def test_rate_limiting_is_exact_for_bursts_exceeding_task_capacity(any_spark):
    rng, rows, expected = random.Random(3), [], {}
    for customer, count, span_seconds in (
        ("endless", 400, 200),
        ("bursty", 120, 500),
        ("calm", 10, 900),
    ):
        offsets = sorted(rng.randrange(span_seconds) for _ in range(count))
        ids = [f"{customer}{i:03d}" for i in range(count)]
        rows += [
            (txn_id, customer, START + timedelta(seconds=offset))
            for txn_id, offset in zip(ids, offsets)
        ]
        expected |= zip(
            ids, brute_force.rate_limit_decisions(offsets, limit=3, window=10)
        )
    decisions_df = velocity.decide_admissions(
        make_df(any_spark, EVENTS_SCHEMA, rows), velocity.VelocityLimit(3, 10)
    )
    assert collect_as_dict(decisions_df, "transaction_id", "admitted") == expected
