"""Use analyst feedback on past alerts to suppress likely false positives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from oddspend.functions.times import moment
from oddspend.functions.vectors import DEFAULT_DIMENSION
from oddspend.operators.alerts import build_alerts, current_alerts
from oddspend.operators.search.joins import count_within_radius
from oddspend.operators.search.points import VECTOR_KEY, as_points, as_queries
from oddspend.session import run_concurrently
from oddspend.sources.scratch import materialize
from oddspend.sources.table import Table

MIN_SIMILARITY = 0.8
COUNT_COLUMNS = ("confirmed_count", "dismissed_count")


def reviewed_transactions(alert_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return transactions with closed alerts. ``is_confirmed`` is true if any was resolved; false means dismissed."""
    closed = current_alerts(alert_log, updates).filter(
        col("status").isin("resolved", "false_positive")
    )
    return closed.groupBy("transaction_id").agg(
        F.max(col("status") == "resolved").alias("is_confirmed")
    )


def decide_from_past_reviews(
    flagged: DataFrame,
    reviewed: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    dimension: int = DEFAULT_DIMENSION,
) -> DataFrame:
    """Add the counts of similar confirmed and dismissed transactions, and a ``decision``, to each flagged row.

    Both tables need an ``embedding``. Two rows are similar if their cosine similarity, rounded to 6 decimal
    places, is at least ``min_similarity``. A row is ``held`` if it is similar to at least one dismissed
    transaction and no confirmed ones; otherwise it is ``raised``.
    """
    spark = flagged.sparkSession
    radius = round(1 - min_similarity + 5e-7, 9)
    queries, reviewed = run_concurrently(
        spark, lambda: as_queries(flagged, dimension), lambda: materialize(reviewed)
    )

    def count_similar(condition: str, output_column: str) -> DataFrame:
        reviewed_points = as_points(
            reviewed.filter(condition), dimension=dimension, listed=1
        )
        return count_within_radius(queries, reviewed_points, radius).toDF(
            VECTOR_KEY, output_column
        )

    confirmed, dismissed = run_concurrently(
        spark,
        lambda: count_similar("is_confirmed", COUNT_COLUMNS[0]),
        lambda: count_similar("not is_confirmed", COUNT_COLUMNS[1]),
    )
    with_counts = queries.spread(confirmed.join(dismissed, VECTOR_KEY, "full")).fillna(
        0, list(COUNT_COLUMNS)
    )
    is_held = (col("dismissed_count") > 0) & (col("confirmed_count") == 0)
    return materialize(
        with_counts.withColumn("decision", when(is_held, "held").otherwise("raised"))
    )


def write_decisions(decisions: DataFrame, output_dir: str, run_time: datetime) -> None:
    """Write alerts for raised rows to ``alerts``, and alerts for held rows, with their counts, to ``held``."""
    spark = decisions.sparkSession
    is_held = col("decision") == "held"
    raised_at = moment(run_time)
    raised_alerts = build_alerts(decisions.filter(~is_held), raised_at)
    held_rows = decisions.filter(is_held)
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/alerts").replace(raised_alerts),
        lambda: Table(spark, f"{output_dir}/held").replace(
            build_alerts(held_rows, raised_at, keep=COUNT_COLUMNS)
        ),
    )
