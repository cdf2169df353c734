"""Maintain the transaction history table by upserting validated batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, size, struct, when

from oddspend.functions.numbers import nan_to_null
from oddspend.functions.times import parse_moment
from oddspend.operators.relational import top_n_per_group, filter_by_batch_keys
from oddspend.operators.validation import DEFAULT_RULES, Rule, with_failed_rules
from oddspend.sources.table import Table, add_to_tables

# In a merge, a duplicate id is a correction rather than a validation failure.
MERGE_RULES = tuple(rule for rule in DEFAULT_RULES if rule.rule_type != "unique")


class TransactionHistory:
    """Store one row per transaction, with its latest ``change`` type and the ``arrival_no`` of the source row."""

    def __init__(self, spark: SparkSession, path: str):
        self.transactions = Table(
            spark, f"{path}/transactions", keys=["transaction_id"]
        )
        self.quarantine = Table(spark, f"{path}/quarantine", keys=["arrival_no"])

    def start_from(self, snapshot: DataFrame) -> TransactionHistory:
        """Overwrite the history with a snapshot of booked transactions. Ids must be unique; rows are not validated."""
        initial_columns = {
            "amount": nan_to_null("amount"),
            "change": lit("kept"),
            "arrival_no": lit(None).cast("long"),
        }
        self.transactions.replace(snapshot.withColumns(initial_columns))
        return self

    def merge(
        self, incoming: DataFrame, rules: Sequence[Rule] = MERGE_RULES
    ) -> TransactionHistory:
        """Upsert valid rows and quarantine invalid ones with their ``failed_rules``.

        The highest ``arrival_no`` per id is kept across incoming and stored rows, so the merge is idempotent
        and batches can be merged in any order. Only changed rows are written.
        """
        validated = with_failed_rules(incoming, "arrival_no", rules)
        valid = validated.filter(size("failed_rules") == 0)
        invalid = validated.filter(size("failed_rules") > 0)
        valid = valid.withColumns(
            {"txn_date": parse_moment("txn_date"), "amount": nan_to_null("amount")}
        )
        latest = top_n_per_group(valid, ["transaction_id"], [desc("arrival_no")])
        stored = filter_by_batch_keys(
            self.transactions.read(), incoming, ["transaction_id"]
        )
        stored_versions = stored.select(
            "transaction_id", struct("change", "arrival_no").alias("old")
        )
        newer = latest.join(stored_versions, "transaction_id", "left").filter(
            "coalesce(arrival_no > old.arrival_no, true)"
        )
        change_type = when(col("old.change") != "inserted", "updated").otherwise(
            "inserted"
        )
        upserts = newer.withColumn("change", change_type).select(*stored.columns)
        add_to_tables((self.transactions, upserts), (self.quarantine, invalid))
        return self
