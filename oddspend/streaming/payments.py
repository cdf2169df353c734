"""Event-time streaming jobs for transactions that arrive late and out of order.

A transaction is on time if it is received within the allowed lateness after its payment time. The watermark
is the latest receive time minus that lateness, so every on-time transaction before it has arrived. Pending rows
are buffered in a table rather than in per-customer state, because the stream may be skewed towards one customer.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from oddspend.functions.numbers import finite
from oddspend.functions.times import hour_start, hours_between, moment, parse_moment
from oddspend.operators.features import with_temporal_features, with_zscore_against
from oddspend.operators.relational import join_lookup, filter_by_batch_keys
from oddspend.operators.velocity import EVENT_COLUMNS, VelocityLimit, decide_admissions
from oddspend.session import run_concurrently
from oddspend.sources.scratch import materialize, scratch_scope
from oddspend.sources.table import add_to_tables
from oddspend.streaming.job import DeduplicationJob

ALLOWED_LATENESS = timedelta(hours=24)
NO_CATEGORY = "(none)"

_EVENTS_SCHEMA = "transaction_id string, customer_id string, txn_date timestamp_ntz"
_LAST_PAID_SCHEMA = "customer_id string, last_paid timestamp_ntz"
_HOURLY_METRICS_SCHEMA = """
    hour_start timestamp_ntz, category string, txn_count long, fraud_count long,
    total_amount double, max_amount double"""


def deduplicate_payments(df: DataFrame, lateness: timedelta) -> DataFrame:
    """Return the first arrival of each transaction, with a parsed ``txn_date`` and an ``is_timely`` flag."""
    deduplicated = df.filter("is_first and transaction_id is not null").withColumn(
        "txn_date", parse_moment("txn_date")
    )
    is_on_time = col("txn_date").between(
        col("received_at") - lateness, col("received_at")
    )
    return deduplicated.withColumn("is_timely", coalesce(is_on_time, lit(False))).drop(
        "is_first"
    )


class EventTimeOrderingJob(DeduplicationJob):
    """Buffers customers' on-time transactions and releases them once the watermark passes their event time.

    Each batch only appends its own rows to the buffer and advances the watermark (``mark``); all rows before it
    are released. Released rows are evicted once they make up more than half of the buffer table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.untimely = self.table("untimely")
        self.waiting = self.table("waiting", schema=f"{_EVENTS_SCHEMA}, amount double")
        self.progress = self.table("progress", schema="mark timestamp_ntz")

    @abstractmethod
    def release(self, ready: DataFrame, batch: str) -> None:
        """Process released transactions, all of which are later in event time than any released before."""

    def process(self, df: DataFrame, batch: str) -> None:
        payments = materialize(
            deduplicate_payments(df, self.lateness).filter("customer_id is not null")
        )
        _, (max_received_at,) = run_concurrently(
            self.spark,
            lambda: self.untimely.add(
                payments.filter("not is_timely").drop("is_timely"), batch
            ),
            payments.agg(F.max("received_at")).first,
        )
        if max_received_at is not None:
            self._settle(
                payments.filter("is_timely"), max_received_at - self.lateness, batch
            )

    def finish(self) -> None:
        with scratch_scope(self.spark):
            empty_df = self.waiting.read().limit(0)
            self._settle(empty_df, datetime.max, "end")
            self.waiting.replace(empty_df)

    def tidy(self) -> None:
        pending = self.waiting.read().filter(col("txn_date") >= moment(self._mark()))
        if 2 * pending.count() < self.waiting.count():
            self.waiting.replace(pending)
        super().tidy()

    def _settle(self, incoming: DataFrame, watermark: datetime, batch: str) -> None:
        previous_watermark = self._mark(without=batch)
        buffered = self.waiting.read(without=batch)
        incoming, watermark = incoming.select(*buffered.columns), moment(
            max(watermark, previous_watermark)
        )
        pending = buffered.filter(col("txn_date") >= moment(previous_watermark)).union(
            incoming
        )
        run_concurrently(
            self.spark,
            lambda: self.release(pending.filter(col("txn_date") < watermark), batch),
            lambda: self.waiting.add(
                incoming.filter(col("txn_date") >= watermark), batch
            ),
            lambda: self.progress.replace(
                self.spark.range(0, 1, 1, 1).select(watermark.alias("mark")), batch
            ),
        )

    def _mark(self, without: str | None = None) -> datetime:
        return max(
            (row.mark for row in self.progress.read(without).collect()),
            default=datetime.min,
        )


class VelocityLimiter(EventTimeOrderingJob):
    """Admits or rejects each on-time transaction under a velocity limit.

    State holds only the transactions admitted in the latest window, so inactive customers use no state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: VelocityLimit = VelocityLimit(),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.limit = limit
        self.decided = self.table("decisions")
        self.quota_in_use = self.table("quota_in_use", schema=_EVENTS_SCHEMA)

    def release(self, ready: DataFrame, batch: str) -> None:
        # Previously admitted transactions are within the limit, so re-evaluating them restores the quota usage.
        prior_admitted = self.quota_in_use.read(without=batch)
        decisions = materialize(
            decide_admissions(
                prior_admitted.union(ready.select(*prior_admitted.columns)), self.limit
            )
        )
        window_start = decisions.agg(F.max("txn_date")).scalar() - timedelta(
            seconds=self.limit.window_seconds
        )
        admitted_in_window = decisions.filter(
            col("admitted") & (col("txn_date") >= window_start)
        )
        run_concurrently(
            self.spark,
            lambda: self.decided.add(
                decisions.join(prior_admitted, "transaction_id", "left_anti"), batch
            ),
            lambda: self.quota_in_use.replace(
                admitted_in_window.select(*EVENT_COLUMNS), batch
            ),
        )

    def decisions(self) -> DataFrame:
        """Return each deduplicated transaction that has a customer, as ``admitted``, ``rejected`` or ``untimely``."""
        decision = (
            when(col("admitted"), "admitted").otherwise("rejected").alias("decision")
        )
        on_time_decisions = self.decided.read().select(
            "transaction_id", "customer_id", decision
        )
        return on_time_decisions.union(
            self.untimely.read().select(
                "transaction_id", "customer_id", lit("untimely")
            )
        )


class StreamingFeatureJob(EventTimeOrderingJob):
    """Appends each on-time transaction's amount z-score and time since the previous transaction to ``features``.

    ``profiles`` holds the stored ``amount_profiles`` computed from historical transactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.profiles = profiles
        self.features = self.table("features")
        self.last_paid = self.table(
            "last_paid", keys=["customer_id"], schema=_LAST_PAID_SCHEMA
        )

    def release(self, ready: DataFrame, batch: str) -> None:
        prior_last_paid = filter_by_batch_keys(
            self.last_paid.read(without=batch), ready, ["customer_id"]
        )
        lagged = join_lookup(
            with_temporal_features(ready), prior_last_paid, ["customer_id"]
        )
        prev_tx_time = coalesce("prev_tx_time", "last_paid")
        features = with_zscore_against(
            lagged, filter_by_batch_keys(self.profiles, ready, ["customer_id"])
        ).select(
            *EVENT_COLUMNS,
            prev_tx_time.alias("prev_tx_time"),
            hours_between(prev_tx_time, "txn_date").alias("time_since_prev_tx"),
            "amount_zscore",
        )
        last_paid = ready.groupBy("customer_id").agg(
            F.max("txn_date").alias("last_paid")
        )
        add_to_tables(
            (self.features, features), (self.last_paid, last_paid), batch=batch
        )


class HourlyMonitor(DeduplicationJob):
    """Incrementally aggregates transaction counts, known fraud counts and amounts by payment hour and category."""

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.hours = self.table(
            "hours", keys=["hour_start", "category"], schema=_HOURLY_METRICS_SCHEMA
        )

    def process(self, df: DataFrame, batch: str) -> None:
        group_keys = {
            "hour_start": hour_start("txn_date"),
            "category": coalesce("category", lit(NO_CATEGORY)),
        }
        on_time = (
            deduplicate_payments(df, self.lateness)
            .filter("is_timely")
            .withColumns(group_keys)
        )
        additive_aggs = {
            "txn_count": count("*"),
            "fraud_count": count_if("is_fraud"),
            "total_amount": zeroifnull(F.sum(finite("amount"))),
        }
        batch_metrics = on_time.groupBy(*group_keys).agg(
            *(expr.alias(name) for name, expr in additive_aggs.items()),
            F.max(finite("amount")).alias("max_amount"),
        )
        existing = self.hours.read().select(*group_keys, struct("*").alias("old"))
        merge_exprs = {
            name: col(name) + zeroifnull(f"old.{name}") for name in additive_aggs
        }
        merge_exprs["max_amount"] = greatest("max_amount", "old.max_amount")
        self.hours.add(
            batch_metrics.join(existing, list(group_keys), "left")
            .withColumns(merge_exprs)
            .drop("old"),
            batch,
        )

    def figures(self) -> DataFrame:
        return self.hours.read().withColumn("total_amount", F.round("total_amount", 2))
