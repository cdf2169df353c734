from __future__ import annotations

import json
from datetime import datetime
from oddspend.functions.times import moment
from oddspend.operators.alerts import build_alerts, compact_alerts, select_flagged
from oddspend.queries.inputs import table
from tests.building import START, make_transactions, make_df


def make_alerts(spark, count: int, raised_at: datetime = START):
    return build_alerts(make_transactions(spark, ["odd"] * count), moment(raised_at))


def test_missing_columns_use_default_values(spark):
    id_only_df = make_df(spark, "transaction_id string", [("T1",)])
    defaults = (
        "unknown",
        0,
        "unknown",
        "",
        1,
        "Anomaly score 1.00 exceeds threshold",
        "new",
        ([], [], 0),
    )
    assert build_alerts(id_only_df, moment(START)).collect() == [
        ("alert_1704067200_T1", START, "T1", *defaults)
    ]
    assert compact_alerts(id_only_df, moment(START)).collect() == [
        ("T1", START, 0, 0, "", 0)
    ]
    assert select_flagged(id_only_df).isEmpty()
