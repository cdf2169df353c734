"""Per-customer transaction features.

Duplicate rows are counted once. Rows with a null customer id belong to no group and get null features.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    when,
)

from oddspend.functions.numbers import finite
from oddspend.functions.times import calendar_fields, hours_between
from oddspend.operators.hot_keys import SkewAwareGroups
from oddspend.operators.quantiles import equal_frequency_boundaries
from oddspend.operators.relational import join_lookup, require_columns

PAYMENT_ORDER = ("txn_date", "transaction_id")
CUSTOMER_AND_MERCHANT = ("customer_id", "merchant_id")

# Known fraud patterns: a tiny card-testing charge, or a charge far above the customer's usual spend.
TINY_AMOUNTS = (0.01, 1.0)
LARGE_ZSCORES = (5.0, 15.0)

_AMOUNT_AGGREGATES = {
    "_lowest": F.min,
    "_highest": F.max,
    "_mean": avg,
    "_deviation": stddev_samp,
}


def group_by_customer(transactions: DataFrame, *required_cols: str) -> SkewAwareGroups:
    require_columns(transactions, ["transaction_id", "customer_id", *required_cols])
    return SkewAwareGroups.split(transactions, "customer_id", "transaction_id")


def with_customer_features(transactions: DataFrame) -> DataFrame:
    """Add the temporal features, amount z-score and merchant frequency using a single shuffle."""
    groups = group_by_customer(transactions, "merchant_id", "txn_date", "amount")
    enriched_df = _count_merchant_visits(
        _aggregate_amounts(_add_previous_txn_date(groups))
    ).rows()
    return _add_merchant_frequency(
        _add_profile_and_zscore(_add_temporal_features(enriched_df))
    )


def with_temporal_features(transactions: DataFrame) -> DataFrame:
    """Add the weekday, hour, weekend flag, the customer's previous transaction time and the hours since then."""
    return _add_temporal_features(
        _add_previous_txn_date(group_by_customer(transactions, "txn_date")).rows()
    )


def with_amount_zscore(transactions: DataFrame) -> DataFrame:
    """Add the per-customer mean and sample standard deviation of ``amount``, and each row's z-score."""
    return _add_profile_and_zscore(
        _aggregate_amounts(group_by_customer(transactions, "amount")).rows()
    )


def with_merchant_frequency(transactions: DataFrame) -> DataFrame:
    """Add the transaction count for each row's customer and merchant pair."""
    return _add_merchant_frequency(
        _count_merchant_visits(group_by_customer(transactions, "merchant_id")).rows()
    )


def with_amount_score(transactions: DataFrame) -> DataFrame:
    """Add the absolute amount z-score as ``score``, dropping transactions where it is null."""
    scored = with_amount_zscore(transactions).select(
        *transactions.columns, F.abs("amount_zscore").alias("score")
    )
    return scored.filter(col("score").isNotNull())


def amount_profiles(transactions: DataFrame) -> DataFrame:
    """Return each customer's mean and sample standard deviation of finite amounts. Expects deduplicated input."""
    require_columns(transactions, ["customer_id", "amount"])
    aggregates = (expr.alias(name) for name, expr in _amount_aggregates().items())
    return _add_amount_profile(transactions.groupBy("customer_id").agg(*aggregates))


def with_zscore_against(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join precomputed ``amount_profiles`` on customer id and add the amount z-score relative to that profile."""
    return _add_zscore(join_lookup(transactions, profiles, ["customer_id"]))


def with_amount_bin(transactions: DataFrame, bins: int = 10) -> DataFrame:
    """Add ``amount_bin``, the zero-based equal-frequency bin of each finite amount."""
    require_columns(transactions, ["amount"])
    amount = finite("amount")
    boundaries = equal_frequency_boundaries(
        transactions.select(amount.alias("amount")), "amount", bins
    )
    bin_index = sum(
        ((col("amount") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return transactions.withColumn("amount_bin", when(amount.isNotNull(), bin_index))


def with_fraud_patterns(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Flag tiny amounts, very large amounts and merchants new to the customer. ``history`` must be deduplicated."""
    known_pairs = (
        history.select(*CUSTOMER_AND_MERCHANT)
        .distinct()
        .withColumn("_known", lit(True))
    )
    enriched_df = join_lookup(
        with_zscore_against(transactions, amount_profiles(history)),
        known_pairs,
        CUSTOMER_AND_MERCHANT,
    )
    flags = {
        "is_large": _null_to_false(col("amount_zscore") >= LARGE_ZSCORES[0]),
        "is_tiny": _null_to_false(col("amount").between(*TINY_AMOUNTS)),
        "is_new_merchant": isnotnull("customer_id")
        & isnotnull("merchant_id")
        & isnull("_known"),
    }
    return enriched_df.withColumns(flags).drop("_known")


def _add_previous_txn_date(groups: SkewAwareGroups) -> SkewAwareGroups:
    # Rows with a null date sort first, so they only contribute a null lag value.
    return groups.with_lags(PAYMENT_ORDER, {"_previous": ("txn_date", 1)})


def _aggregate_amounts(groups: SkewAwareGroups) -> SkewAwareGroups:
    return groups.with_aggregates(_amount_aggregates())


def _count_merchant_visits(groups: SkewAwareGroups) -> SkewAwareGroups:
    return groups.with_aggregates({"_visits": count("*")}, within=["merchant_id"])


def _amount_aggregates() -> Mapping[str, Column]:
    amount = finite("amount")
    return {name: aggregate(amount) for name, aggregate in _AMOUNT_AGGREGATES.items()}


def _add_temporal_features(df: DataFrame) -> DataFrame:
    previous_time = _null_if_no_customer(col("_previous"))
    lag_features = {
        "prev_tx_time": previous_time,
        "time_since_prev_tx": hours_between(previous_time, "txn_date"),
    }
    return df.withColumns(calendar_fields("txn_date") | lag_features).drop("_previous")


def _add_amount_profile(df: DataFrame) -> DataFrame:
    """Add the mean and standard deviation. The latter is exactly 0 for constant amounts, with no rounding error."""
    is_constant = col("_lowest") == col("_highest")
    mean = when(is_constant, col("_lowest")).otherwise(col("_mean"))
    stddev = when(is_constant & isnotnull("_deviation"), 0.0).otherwise(
        col("_deviation")
    )
    profile = {
        "customer_avg_amount": _null_if_no_customer(mean),
        "customer_std_amount": _null_if_no_customer(stddev),
    }
    return df.withColumns(profile).drop(*_AMOUNT_AGGREGATES)


def _add_zscore(df: DataFrame) -> DataFrame:
    stddev = col("customer_std_amount")
    zscore = (finite("amount") - col("customer_avg_amount")) / when(
        stddev == 0, 1.0
    ).otherwise(stddev)
    return df.withColumn("amount_zscore", F.round(zscore, 6))


def _add_profile_and_zscore(df: DataFrame) -> DataFrame:
    return _add_zscore(_add_amount_profile(df))


def _add_merchant_frequency(df: DataFrame) -> DataFrame:
    visit_count = when(isnotnull("merchant_id"), col("_visits"))
    return df.withColumn("merchant_frequency", _null_if_no_customer(visit_count)).drop(
        "_visits"
    )


def _null_if_no_customer(value: Column) -> Column:
    return when(isnotnull("customer_id"), value)


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
