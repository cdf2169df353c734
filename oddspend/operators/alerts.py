"""Operators for building, filtering and updating alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    format_string,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from oddspend.functions.numbers import finite, nan_to_null
from oddspend.functions.times import epoch_seconds, moment
from oddspend.operators.detectors.scores import preferred_score_and_flag
from oddspend.operators.hot_keys import salted_join_lookup
from oddspend.operators.relational import (
    join_lookup,
    column_or_default,
    top_n_per_group,
    filter_by_batch_keys,
)
from oddspend.sources import schemas

# Valid alert statuses; the first two mean that the alert is still open.
STATUSES = ("new", "investigating", "resolved", "false_positive")
OPEN_STATUSES = STATUSES[:2]
UNKNOWN = "unknown"

# Alert reasons. Downstream consumers of the log depend on this exact wording.
KNOWN_FRAUD_REASON = "Transaction flagged as potentially fraudulent"
SCORE_REASON = "Anomaly score %.2f exceeds threshold"

MIN_CONFIDENCE = 0.8
MAX_DAILY_ALERTS = 1_000

# Default values used when an alert's transaction details are missing.
_DEFAULT_DETAILS = {
    "customer_id": UNKNOWN,
    "amount": 0.0,
    "merchant_id": UNKNOWN,
    "description": "",
}


def select_flagged(scored: DataFrame, flag: str | None = None) -> DataFrame:
    """Return rows where ``flag`` (default: the preferred flag column) is true, or no rows if there is no flag column."""
    return scored.filter(col(flag) if flag else preferred_score_and_flag(scored)[1])


def with_transaction_details(flagged: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join transaction details onto the flagged rows, using defaults for unmatched transaction ids."""
    details = transactions.select(
        "transaction_id", *_DEFAULT_DETAILS, "is_fraud", lit(True).alias("_found")
    )
    filled_columns = {
        name: when(col("_found"), col(name)).otherwise(default)
        for name, default in _DEFAULT_DETAILS.items()
    }
    return (
        join_lookup(flagged, details, ["transaction_id"])
        .withColumns(filled_columns)
        .drop("_found")
    )


def build_alerts(
    flagged: DataFrame,
    raised_at: Column,
    use_fraud_labels: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one new alert per row, with its nearest neighbours as evidence. Missing columns get default values.

    The id is derived from the timestamp and transaction id, so a retried job produces the same alerts and the
    log can deduplicate them. With ``use_fraud_labels``, rows labelled as fraud get :data:`KNOWN_FRAUD_REASON`.
    The columns in ``keep`` are passed through after the alert columns.
    """

    def get_detail(name: str) -> Column:
        return column_or_default(flagged, name, lit(_DEFAULT_DETAILS[name]))

    transaction_id = column_or_default(flagged, "transaction_id", lit(UNKNOWN)).cast(
        "string"
    )
    alert_id = concat_ws(
        "_",
        lit("alert"),
        epoch_seconds(raised_at),
        coalesce(transaction_id, lit(UNKNOWN)),
    )
    score = column_or_default(flagged, "anomaly_score", lit(1.0)).cast("double")
    is_known_fraud = column_or_default(flagged, "is_fraud", lit(False)) & lit(
        use_fraud_labels
    )
    reason = when(is_known_fraud, KNOWN_FRAUD_REASON).otherwise(
        format_string(SCORE_REASON, bround(score, 2))
    )
    evidence = struct(
        column_or_default(flagged, "nearest_neighbors", array()),
        column_or_default(flagged, "nearest_distances", array()),
        column_or_default(flagged, "avg_distance", lit(0.0)),
    )
    return flagged.select(
        alert_id.alias("alert_id"),
        raised_at.alias("raised_at"),
        transaction_id.alias("transaction_id"),
        get_detail("customer_id").alias("customer_id"),
        nan_to_null(get_detail("amount").cast("double")).alias("amount"),
        column_or_default(flagged, "merchant", get_detail("merchant_id")).alias(
            "merchant"
        ),
        get_detail("description").alias("description"),
        score.alias("anomaly_score"),
        reason.alias("reason"),
        lit(STATUSES[0]).alias("status"),
        evidence.cast(schemas.EVIDENCE).alias("evidence"),
        *keep,
    )


def compact_alerts(
    flagged: DataFrame, raised_at: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Build six-field alerts for downstream systems, preceded by the ``keep`` columns. Missing numbers become 0."""

    def finite_or_zero(name: str) -> Column:
        return zeroifnull(
            finite(column_or_default(flagged, name, lit(None)).cast("double"))
        ).alias(name)

    return flagged.select(
        *keep,
        "transaction_id",
        raised_at.alias("raised_at"),
        finite_or_zero("anomaly_score"),
        finite_or_zero("confidence"),
        coalesce(column_or_default(flagged, "description", lit(None)), lit("")).alias(
            "description"
        ),
        finite_or_zero("amount"),
    )


def filter_alerts(
    alerts: DataFrame,
    now: datetime,
    status: str | None = None,
    days: float | None = None,
    customer_id: str | None = None,
) -> DataFrame:
    """Return the alerts that match all the given filters. Empty strings and ``days=0`` are treated as unset."""
    if status:
        alerts = alerts.filter(col("status") == status)
    if days:
        cutoff = now - timedelta(days=days)
        alerts = alerts.filter(col("raised_at") >= moment(cutoff))
        if "alert_day" in alerts.columns:
            alerts = alerts.filter(col("alert_day") >= moment(cutoff).cast("date"))
    if customer_id:
        alerts = alerts.filter(col("customer_id") == customer_id)
    return alerts


def deduplicate_alerts(log: DataFrame) -> DataFrame:
    """Deduplicate the log by ``alert_id``, keeping the earliest entry."""
    return top_n_per_group(log, ["alert_id"], ["entry_no"])


def current_alerts(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return deduplicated alerts, each with the ``status`` of its latest valid update, if any."""
    changes = summarize_updates(updates.filter(col("status").isin(*STATUSES))).select(
        "alert_id", "last_change"
    )
    alerts = deduplicate_alerts(log).join(changes, "alert_id", "left")
    return alerts.withColumn("status", coalesce("last_change.status", "status")).drop(
        "last_change"
    )


def is_confident(min_confidence: float = MIN_CONFIDENCE) -> Column:
    return coalesce(nan_to_null("anomaly_score") >= min_confidence, lit(False))


def prioritize_alerts(
    log: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_per_day: int = MAX_DAILY_ALERTS,
) -> DataFrame:
    """Return each day's top ``max_per_day`` confident alerts, with ``priority`` ranked by descending ``avg_distance``."""
    derived_columns = {
        "alert_day": col("raised_at").cast("date"),
        "avg_distance": nan_to_null("evidence.avg_distance"),
    }
    alerts = deduplicate_alerts(
        log.withColumns(derived_columns).select(
            "entry_no", "alert_id", "anomaly_score", *derived_columns
        )
    )
    order = [desc_nulls_last("avg_distance"), "entry_no"]
    return top_n_per_group(
        alerts.filter(is_confident(min_confidence)),
        ["alert_day"],
        order,
        max_per_day,
        "priority",
    )


def with_rejection_reason(updates: DataFrame, log: DataFrame) -> DataFrame:
    """Validate updates against the log and add a rejection ``reason``, which is null for valid updates."""
    known_ids = (
        filter_by_batch_keys(log.select("alert_id"), updates, ["alert_id"])
        .distinct()
        .withColumn("_known", lit(True))
    )
    valid_status = coalesce(col("status").isin(*STATUSES), lit(False))
    reason = when(isnull("_known"), "unknown_alert").when(
        ~valid_status, "invalid_status"
    )
    return (
        salted_join_lookup(updates, known_ids, "alert_id")
        .withColumn("reason", reason)
        .drop("_known")
    )


def has_note() -> Column:
    return coalesce(col("note") != "", lit(False))


def summarize_updates(
    valid_updates: DataFrame, previous_summaries: DataFrame | None = None
) -> DataFrame:
    """Return each alert's ``last_change`` and ``last_note`` (by timestamp, then update id) and update and note counts.

    The result is independent of update order. Pass it back as ``previous_summaries`` to aggregate incrementally.
    """
    summaries = valid_updates.select(
        "alert_id",
        struct("updated_at", "update_id", "status").alias("last_change"),
        when(has_note(), struct("updated_at", "update_id", "note")).alias("last_note"),
        lit(1).cast("long").alias("update_count"),
        has_note().cast("long").alias("note_count"),
    )
    summaries = (
        summaries
        if previous_summaries is None
        else summaries.unionByName(previous_summaries)
    )
    return summaries.groupBy("alert_id").agg(
        *(F.max(name).alias(name) for name in ("last_change", "last_note")),
        *(F.sum(name).alias(name) for name in ("update_count", "note_count")),
    )
