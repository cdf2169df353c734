"""Alert reports on merchants, customers and detector performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    posexplode_outer,
    try_divide,
    when,
)

from oddspend.functions.numbers import finite
from oddspend.functions.times import hours_between, month_label
from oddspend.operators.alerts import (
    OPEN_STATUSES,
    UNKNOWN,
    current_alerts,
    deduplicate_alerts,
)
from oddspend.operators.hot_keys import salted_join_lookup
from oddspend.operators.privacy import mask_columns
from oddspend.operators.quantiles import exact_quantiles
from oddspend.operators.relational import join_lookup
from oddspend.sources.scratch import materialize


def outcomes_by_merchant(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each merchant's alert counts by current status and the false positive share of its closed alerts."""
    alerts = current_alerts(log, updates)
    status = col("status")
    resolved_count = count_if(status == "resolved")
    false_positive_count = count_if(status == "false_positive")
    return alerts.groupBy(coalesce("merchant", lit(UNKNOWN)).alias("merchant")).agg(
        count("*").alias("alert_count"),
        count_if(status.isin(*OPEN_STATUSES)).alias("open_count"),
        resolved_count.alias("resolved_count"),
        false_positive_count.alias("false_positive_count"),
        try_divide(false_positive_count, resolved_count + false_positive_count).alias(
            "false_positive_share"
        ),
    )


def latency_by_month(transactions: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize alert coverage of known fraud and hours to first alert, per transaction month."""
    fraud = transactions.filter("is_fraud and txn_date is not null").select(
        "transaction_id", "txn_date"
    )
    alerts = join_lookup(
        log.select("transaction_id", "raised_at"), fraud, ["transaction_id"], "inner"
    )
    first_alerts = (
        alerts.filter("raised_at >= txn_date")
        .groupBy("transaction_id")
        .agg(F.min("raised_at").alias("raised_at"))
    )
    latency_columns = [
        month_label("txn_date").alias("txn_month"),
        hours_between("txn_date", "raised_at").alias("hours"),
    ]
    latencies = materialize(
        fraud.join(first_alerts, "transaction_id", "left").select(*latency_columns)
    )
    monthly_stats = latencies.groupBy("txn_month").agg(
        count("*").alias("fraud_count"),
        count("hours").alias("alerted_count"),
        avg("hours").alias("mean_hours"),
    )
    quantiles = exact_quantiles(
        latencies, "hours", {"median_hours": 0.5, "p95_hours": 0.95}, ["txn_month"]
    )
    return monthly_stats.join(quantiles, "txn_month", "left")


def evidence_details(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize the transaction details of the nearest neighbours in each log entry's evidence."""
    neighbors = log.select(
        "entry_no",
        posexplode_outer("evidence.nearest_neighbors").alias("place", "transaction_id"),
    )
    details = transactions.select(
        "transaction_id", "amount", "description", "is_fraud", lit(True).alias("found")
    )
    enriched = salted_join_lookup(neighbors, details, "transaction_id")
    return enriched.groupBy("entry_no").agg(
        count("place").alias("neighbor_count"),
        count("found").alias("found_count"),
        count_if("is_fraud").alias("fraud_count"),
        avg(finite("amount")).alias("typical_amount"),
        min_by("description", when(col("found"), col("place"))).alias(
            "nearest_description"
        ),
    )


def open_cases(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one case per known customer with open alerts, with card and account numbers masked."""
    alerts = deduplicate_alerts(log).filter(
        col("status").isin(*OPEN_STATUSES) & (col("customer_id") != UNKNOWN)
    )
    cases = alerts.groupBy("customer_id").agg(
        count("*").alias("open_alerts"),
        count_distinct("transaction_id").alias("transaction_count"),
        F.min("raised_at").alias("first_raised_at"),
        F.max(finite("anomaly_score")).alias("max_score"),
    )
    masked_accounts = mask_columns(
        accounts.select("customer_id", "credit_card", "account_number")
    )
    return cases.join(masked_accounts, "customer_id", "left")
