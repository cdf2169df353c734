"""Streaming jobs for alerts and alert status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from oddspend.operators.alerts import (
    MAX_DAILY_ALERTS,
    MIN_CONFIDENCE,
    is_confident,
    summarize_updates,
    with_rejection_reason,
)
from oddspend.operators.relational import top_n_per_group, filter_by_batch_keys
from oddspend.sources import schemas
from oddspend.sources.scratch import materialize
from oddspend.sources.table import add_to_tables
from oddspend.streaming.job import DeduplicationJob, StreamJob


class AlertStatusTracker(StreamJob):
    """Maintains each alert's current status from updates that may be late or duplicated.

    Lateness is unbounded, and an older update never overwrites a newer one. Updates for alerts that are not in
    ``log``, or with an invalid status, are written to ``rejected``.
    """

    schema = schemas.ALERT_UPDATES
    arrival_order = ("update_id",)

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame):
        super().__init__(spark, folder)
        self.log = log
        self.summaries = self.table("statuses", keys=["alert_id"])
        self.rejected = self.table("rejected")

    def read(self, landing_path: str) -> DataFrame:
        return super().read(landing_path).dropDuplicates(["update_id"])

    def process(self, df: DataFrame, batch: str) -> None:
        validated = materialize(with_rejection_reason(df, self.log))
        valid = validated.filter("reason is null")
        rejected = validated.filter("reason is not null")
        existing = (
            filter_by_batch_keys(self.summaries.read(), valid, ["alert_id"])
            if self.summaries.exists()
            else None
        )
        add_to_tables(
            (self.summaries, summarize_updates(valid, existing)),
            (self.rejected, rejected),
            batch=batch,
        )

    def statuses(self) -> DataFrame:
        summaries = self.summaries.read().withColumn("last_note", col("last_note.note"))
        return summaries.select(
            "alert_id",
            "last_change.status",
            "last_change.updated_at",
            "update_count",
            "last_note",
        )


class AlertRateLimiter(DeduplicationJob):
    """Writes the earliest high-confidence alerts to ``outgoing``, up to a daily cap, and records every decision."""

    schema = schemas.ALERT_LOG
    arrival_order = ("raised_at", "entry_no")
    identity = "alert_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_confidence: float = MIN_CONFIDENCE,
        per_day: int = MAX_DAILY_ALERTS,
    ):
        super().__init__(spark, folder)
        self.min_confidence = min_confidence
        self.per_day = per_day
        self.decisions = self.table("decisions")
        self.outgoing = self.table("outgoing")
        self.day_counts = self.table(
            "day_counts", keys=["alert_day"], schema="alert_day date, passed int"
        )

    def process(self, df: DataFrame, batch: str) -> None:
        entries = df.withColumn("alert_day", col("raised_at").cast("date"))
        meets_threshold = is_confident(self.min_confidence)
        eligible = entries.filter(col("is_first") & meets_threshold).select(
            "alert_day", *self.arrival_order
        )
        ranked = top_n_per_group(
            eligible, ["alert_day"], self.arrival_order, self.per_day, "turn"
        )
        ranked = ranked.join(self.day_counts.read(without=batch), "alert_day", "left")
        passed = ranked.select(
            "entry_no",
            "alert_day",
            (col("turn") + zeroifnull("passed")).alias("pass_no"),
        )
        passed = materialize(passed.filter(col("pass_no") <= self.per_day))

        decision = (
            when(~col("is_first"), "repeat")
            .when(~meets_threshold, "low_confidence")
            .when(isnull("pass_no"), "over_cap")
            .otherwise("passed")
        )
        joined = entries.join(passed.drop("alert_day"), "entry_no", "left")
        add_to_tables(
            (
                self.decisions,
                joined.select(
                    "entry_no", "alert_day", decision.alias("decision"), "pass_no"
                ),
            ),
            (self.outgoing, joined.filter("pass_no is not null").drop("is_first")),
            (
                self.day_counts,
                passed.groupBy("alert_day").agg(F.max("pass_no").alias("passed")),
            ),
            batch=batch,
        )
