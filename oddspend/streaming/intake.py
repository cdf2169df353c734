"""Ingestion jobs that validate incoming rows and route each to an accepted table or a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size

from oddspend.functions.times import parse_moment
from oddspend.operators.validation import DEFAULT_RULES, Rule, with_failed_rules
from oddspend.sources import schemas
from oddspend.sources.csv_uploads import (
    CONTINUATION,
    upload_names_table,
    add_line_positions,
    parse_uploads,
    stream_lines,
)
from oddspend.sources.scratch import materialize
from oddspend.sources.table import add_to_tables
from oddspend.streaming.job import DeduplicationJob, StreamJob


class InboxValidationJob(DeduplicationJob):
    """Appends rows that pass every rule to ``accepted``, with parsed dates, and the rest to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        if any(
            rule.rule_type == "unique" and rule.field != self.identity for rule in rules
        ):
            raise ValueError(f"A stream can check uniqueness only of {self.identity}")
        self.rules = rules
        self.accepted = self.table("accepted")
        self.quarantine = self.table("quarantine")

    def process(self, df: DataFrame, batch: str) -> None:
        validated = with_failed_rules(
            df, "arrival_no", self.rules, repeats={self.identity: ~col("is_first")}
        )
        validated = validated.drop("is_first")
        is_valid = size("failed_rules") == 0
        accepted = (
            validated.filter(is_valid)
            .drop("failed_rules")
            .withColumn("txn_date", parse_moment("txn_date"))
        )
        add_to_tables(
            (self.accepted, accepted),
            (self.quarantine, validated.filter(~is_valid)),
            batch=batch,
        )

    def routes(self) -> DataFrame:
        """Return each row's route (accepted or quarantined) and the rules it failed."""
        quarantined = self.quarantine.read().select(
            "arrival_no", lit("quarantined").alias("route"), "failed_rules"
        )
        return quarantined.union(
            self.accepted.read().select("arrival_no", lit("accepted"), array())
        )


class CsvIngestionJob(StreamJob):
    """Loads valid records from uploaded CSV files into ``transactions`` and the rest into ``quarantine``.

    The checkpoint tracks processed files, so no file is loaded twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.transactions = self.table(
            "transactions", schema=f"file_name string, {schemas.TRANSACTIONS}"
        )
        self.quarantine = self.table(
            "quarantine", schema="file_name string, reason string, record string"
        )

    def read(self, landing_path: str) -> DataFrame:
        self._names = upload_names_table(self.spark, landing_path)
        return stream_lines(self.spark, landing_path, self.source_options())

    def receive(self, micro_batch: DataFrame) -> DataFrame:
        return super().receive(add_line_positions(micro_batch))

    def process(self, df: DataFrame, batch: str) -> None:
        records = materialize(parse_uploads(df, self._names.read()))
        is_valid = col("outcome") == "ok"
        quarantined = records.filter(~is_valid).select(
            "file_name", col("outcome").alias("reason"), "record"
        )
        accepted = records.filter(is_valid).drop("outcome", "record")
        add_to_tables(
            (self.transactions, accepted), (self.quarantine, quarantined), batch=batch
        )

    def outcomes(self) -> DataFrame:
        """Return every processed record with its file name and outcome, plus its fields if it was loaded."""
        accepted = self.transactions.read().withColumn("outcome", lit("ok"))
        quarantined = self.quarantine.read().select(
            "file_name", col("reason").alias("outcome")
        )
        return quarantined.filter(col("outcome") != CONTINUATION).unionByName(
            accepted, allowMissingColumns=True
        )
