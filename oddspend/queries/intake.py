"""Queries for data ingestion, validation, upserts, masking and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get

from oddspend.functions.numbers import constant_array
from oddspend.operators import validation
from oddspend.operators.privacy import mask_columns
from oddspend.operators.relational import collect_bounded
from oddspend.plans.history import TransactionHistory
from oddspend.plans.reports import write_validation_report
from oddspend.queries.inputs import RUN_TIME, history, resolve_output_dir, table
from oddspend.sources.csv_tables import export_with_sample
from oddspend.sources.csv_uploads import land_uploads
from oddspend.sources.rules import load_rules, save_rules
from oddspend.streaming.intake import CsvIngestionJob

_MAX_RULES = 10_000


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded CSV files and return each record with its typed values or its quarantine reason."""
    base_dir = resolve_output_dir(spark, output_dir)
    land_uploads(table(spark, data_dir, "txn_csv_files"), f"{base_dir}/landing")
    job = CsvIngestionJob(spark, base_dir)
    job.catch_up(f"{base_dir}/landing")
    return job.outcomes()


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transaction history to CSV, along with a sample file, and read the export back."""
    return export_with_sample(
        table(spark, data_dir, "txn_history"), resolve_output_dir(spark, output_dir)
    ).read()


def merge_inbox_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid inbox rows into a stored copy of the transaction history and return the result."""
    history_store = TransactionHistory(
        spark, resolve_output_dir(spark, output_dir)
    ).start_from(history(spark, data_dir))
    return history_store.merge(table(spark, data_dir, "txn_inbox")).transactions.read()


def validate_default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inbox against the six default rules and return each failure with its row and invalid value."""
    failures_df = validation.list_failures(
        table(spark, data_dir, "txn_inbox"), "arrival_no"
    )
    return failures_df.select(
        "arrival_no", "rule", "text_value", col("number_value").alias("amount_value")
    )


def validation_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of each default rule per source file."""
    return validation.failure_rates(
        table(spark, data_dir, "txn_inbox"), "arrival_no", "file_name"
    )


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user-defined rules to the inbox and return each rule's failure count and first ten failing rows."""
    base_dir = resolve_output_dir(spark, output_dir)
    rule_rows = collect_bounded(
        table(spark, data_dir, "validation_rules").orderBy("rule_no"),
        _MAX_RULES,
        "rules",
    )
    rules = [
        validation.Rule(row.field, row.rule_type, row.parameters, row.description)
        for row in rule_rows
    ]
    save_rules(spark, rules, f"{base_dir}/rules.json")

    inbox_df = table(spark, data_dir, "txn_inbox")
    rules = load_rules(spark, f"{base_dir}/rules.json")
    report_df = write_validation_report(
        inbox_df, "arrival_no", rules, f"{base_dir}/validation_report.json", RUN_TIME
    )
    return report_df.select(
        get(
            constant_array([row.rule_no for row in rule_rows], "long"), "rule_place"
        ).alias("rule_no"),
        "field",
        "rule_type",
        "failure_count",
        "is_valid",
        array_join(col("failures.row").cast("array<string>"), ",").alias(
            "first_failures"
        ),
    )


def mask_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all but the last four characters of each sensitive column in the account records."""
    return mask_columns(table(spark, data_dir, "account_records"))
