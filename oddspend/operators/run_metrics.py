"""Summaries of the timings, counts and host load recorded for scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
)

from oddspend.functions.numbers import finite

# Run metric columns: timings in seconds, gauges as a percentage of host capacity, and counters.
TIMINGS = ("preprocessing_time", "embedding_time", "detection_time", "total_time")
GAUGES = ("cpu_percent", "memory_percent", "disk_usage_percent")
COUNTERS = ("transactions_processed", "anomalies_detected", "alerts_generated")

_SUMMARY_SCHEMA = """struct<metric: string, value_count: long, mean: double, std: double,
    min_value: double, max_value: double, total: long>"""


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return one row per metric in ``runs``: count and mean, plus the total for counters or std/min/max otherwise."""

    def summarize_metric(name: str) -> Column:
        value = finite(col(name).cast("double"))
        null = lit(None)
        dispersion = [stddev_pop(value), F.min(value), F.max(value)]
        stats = (
            [null, null, null, F.sum(name)] if name in COUNTERS else [*dispersion, null]
        )
        return struct(lit(name), count(value), avg(value), *stats).cast(_SUMMARY_SCHEMA)

    metrics = [name for name in (*TIMINGS, *GAUGES, *COUNTERS) if name in runs.columns]
    aggregated = runs.agg(
        count("*").alias("runs"),
        array(*map(summarize_metric, metrics)).alias("summaries"),
    )
    return aggregated.filter("runs > 0").select(inline("summaries"))
