"""Update customer spending profiles incrementally, without rescanning the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from oddspend.functions.numbers import finite
from oddspend.operators.relational import (
    top_n_per_group,
    filter_by_batch_keys,
    find_new_rows,
)
from oddspend.session import run_concurrently
from oddspend.sources.scratch import materialize, scratch_scope
from oddspend.sources.table import Table, add_to_tables

_CUSTOMER_MERCHANT_KEYS = ["customer_id", "merchant_id"]
_COUNT_COLUMNS = ("txn_count", "new_txn_count", "merchant_count", "amount_count")


class CustomerProfiles:
    """Store profiles as mergeable counts and statistical moments (Chan et al., 1983).

    Two narrow state tables track the transaction ids and customer-merchant pairs already counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._profiles = Table(spark, f"{path}/profiles", keys=["customer_id"])
        self._ids = Table(spark, f"{path}/counted_ids")
        self._pairs = Table(spark, f"{path}/counted_pairs")

    def start_from(self, history: DataFrame) -> CustomerProfiles:
        """Rebuild the profiles from ``history``, which must have unique transaction ids."""
        with scratch_scope(self.spark):
            transactions = materialize(
                history.select("transaction_id", *_CUSTOMER_MERCHANT_KEYS, "amount")
            )
            ids = transactions.select("transaction_id")
            pairs = _pairs(transactions)
            run_concurrently(
                self.spark,
                lambda: self._ids.replace(ids),
                lambda: self._pairs.replace(pairs),
            )
            self._profiles.replace(
                _summarize_customers(transactions, self._pairs.read(), are_new=False)
            )
        return self

    def merge(self, incoming: DataFrame, batch_id: str) -> CustomerProfiles:
        """Merge the first arrival of each transaction id not yet counted. Replaying a batch is a no-op."""
        if self._profiles.has(batch_id):
            return self
        with scratch_scope(self.spark):
            deduplicated = top_n_per_group(
                incoming.filter("transaction_id is not null"),
                ["transaction_id"],
                ["arrival_no"],
            )
            deduplicated = deduplicated.select(
                "transaction_id", *_CUSTOMER_MERCHANT_KEYS, "amount"
            )
            known_ids = filter_by_batch_keys(
                self._ids.read(without=batch_id), incoming, ["transaction_id"]
            )
            new_rows = materialize(
                deduplicated.join(known_ids, "transaction_id", "left_anti")
            )
            new_pairs = find_new_rows(
                self._pairs.read(without=batch_id),
                _pairs(new_rows),
                _CUSTOMER_MERCHANT_KEYS,
            )
            add_to_tables(
                (self._ids, new_rows.select("transaction_id")),
                (self._pairs, new_pairs),
                batch=batch_id,
            )
            # Write the profiles last, because that write marks the batch as committed.
            summaries = _summarize_customers(
                new_rows, self._pairs.read_batch(batch_id), are_new=True
            )
            self._profiles.add(
                _merge_with_stored(
                    summaries,
                    filter_by_batch_keys(
                        self._profiles.read(), new_rows, ["customer_id"]
                    ),
                ),
                batch_id,
            )
        return self

    def read(self) -> DataFrame:
        """Return each customer's counts, and the mean and sample standard deviation of their finite amounts."""
        is_constant = col("min_amount") == col("max_amount")
        variance = when(is_constant, 0.0).otherwise(col("squares")) / (
            col("amount_count") - 1
        )
        return self._profiles.read().select(
            "customer_id",
            "txn_count",
            "new_txn_count",
            "merchant_count",
            when(is_constant, col("min_amount"))
            .otherwise(col("mean"))
            .alias("avg_amount"),
            when(col("amount_count") > 1, sqrt(variance)).alias("std_amount"),
        )


def _pairs(transactions: DataFrame) -> DataFrame:
    return transactions.select(_CUSTOMER_MERCHANT_KEYS).dropna().distinct()


def _summarize_customers(
    transactions: DataFrame, new_pairs: DataFrame, are_new: bool
) -> DataFrame:
    amount = finite("amount")
    rows_with_customer = transactions.filter("customer_id is not null")
    summaries = rows_with_customer.groupBy("customer_id").agg(
        count("*").alias("txn_count"),
        count_if(lit(are_new)).alias("new_txn_count"),
        count(amount).alias("amount_count"),
        avg(amount).alias("mean"),
        zeroifnull(var_pop(amount) * count(amount)).alias("squares"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )
    merchant_counts = new_pairs.groupBy("customer_id").agg(
        count("*").alias("merchant_count")
    )
    return summaries.join(merchant_counts, "customer_id", "left").fillna(
        0, ["merchant_count"]
    )


def _merge_with_stored(summaries: DataFrame, stored: DataFrame) -> DataFrame:
    """Combine the statistics of each customer in ``summaries`` with their stored profile, if any."""
    previous = stored.select("customer_id", struct(*stored.columns).alias("old"))
    new_count = col("amount_count")
    old_count = col("old.amount_count")
    mean_delta = col("mean") - col("old.mean")
    new_weight = try_divide(new_count, new_count + old_count)
    merged_columns = {
        **{name: col(name) + zeroifnull(f"old.{name}") for name in _COUNT_COLUMNS},
        "mean": coalesce(col("old.mean") + mean_delta * new_weight, "mean", "old.mean"),
        "squares": col("squares")
        + zeroifnull("old.squares")
        + zeroifnull(mean_delta * mean_delta * old_count * new_weight),
        "min_amount": least("min_amount", "old.min_amount"),
        "max_amount": greatest("max_amount", "old.max_amount"),
    }
    return (
        summaries.join(previous, "customer_id", "left")
        .withColumns(merged_columns)
        .drop("old")
    )
