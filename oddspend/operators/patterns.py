"""Spending pattern summaries for analysts, by time of week, category sequence and cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from oddspend.operators.features import (
    PAYMENT_ORDER,
    group_by_customer,
    with_temporal_features,
)
from oddspend.operators.quantiles import exact_quantiles
from oddspend.operators.relational import mode_per_group
from oddspend.sources.scratch import materialize


def fraud_by_time_of_week(transactions: DataFrame) -> DataFrame:
    """Compute volume, fraud rate among labelled rows and median time between payments per weekday and hour."""
    keys = ["day_of_week", "hour"]
    features = with_temporal_features(transactions.filter("txn_date is not null"))
    features = materialize(features.select(*keys, "is_fraud", "time_since_prev_tx"))
    volumes = features.groupBy(*keys).agg(
        count("*").alias("txn_count"),
        count_if("is_fraud").alias("fraud_count"),
        try_divide(count_if("is_fraud"), count("is_fraud")).alias("fraud_rate"),
    )
    return volumes.join(
        exact_quantiles(
            features, "time_since_prev_tx", {"median_gap_hours": 0.5}, keys
        ),
        keys,
        "left",
    )


def category_sequences(transactions: DataFrame) -> DataFrame:
    """Count three-category sequences in each customer's consecutive payments, and how often they end in fraud."""
    valid = transactions.dropna(subset=["customer_id", "txn_date", "category"])
    lags = {"first_category": ("category", 2), "second_category": ("category", 1)}
    sequences = (
        group_by_customer(valid)
        .with_lags(PAYMENT_ORDER, lags)
        .rows()
        .filter("first_category is not null")
    )
    return sequences.groupBy(*lags, col("category").alias("third_category")).agg(
        count("*").alias("occurrence_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if("is_fraud").alias("fraud_count"),
    )


def cluster_profiles(clusters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each cluster's size, plus top category and customer, merchant and fraud counts of matched transactions."""
    members = materialize(
        clusters.select("transaction_id", "cluster_no").join(
            transactions, "transaction_id", "left"
        )
    )
    counts = members.groupBy("cluster_no").agg(
        count("*").alias("point_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("merchant_id").alias("merchant_count"),
        count_if("is_fraud").alias("fraud_count"),
    )
    top_categories = mode_per_group(
        members, "category", ["cluster_no"]
    ).withColumnRenamed("category", "top_category")
    return counts.join(top_categories, "cluster_no", "left")
