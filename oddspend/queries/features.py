"""Queries for cleaning, feature engineering, imputation, sampling and synthetic test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.text import clean_text
from oddspend.operators import (
    features,
    imputation,
    patterns,
    sampling,
    synthesis,
    velocity,
)
from oddspend.operators.ordering import split_into_range_batches
from oddspend.operators.relational import mode_per_group
from oddspend.plans.preprocessing import IMPUTED_STRING_COLUMNS, preprocess
from oddspend.plans.profiles import CustomerProfiles
from oddspend.queries.inputs import (
    RUN_TIME,
    history,
    load_history,
    new_transactions,
    resolve_output_dir,
    stop_words,
    table,
)
from oddspend.sources.scratch import materialize, materialize_with_count
from oddspend.sources.table import Table


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase descriptions and remove stop words, returning variants with and without digits."""
    excluded_words = stop_words(spark, data_dir)
    return history(spark, data_dir, "description").select(
        "transaction_id",
        clean_text("description", excluded_words).alias("cleaned_description"),
        clean_text("description", excluded_words, keep_digits=True).alias(
            "cleaned_with_digits"
        ),
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and the time since the customer's previous transaction."""
    columns = ("customer_id", "txn_date")
    return features.with_temporal_features(
        load_history(spark, data_dir, *columns)
    ).drop(*columns)


def customer_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount z-score with the customer's mean and standard deviation."""
    columns = ("customer_id", "amount")
    return features.with_amount_zscore(load_history(spark, data_dir, *columns)).drop(
        *columns
    )


def merchant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each transaction's customer pays that merchant."""
    return features.with_merchant_frequency(
        load_history(spark, data_dir, "customer_id", "merchant_id")
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in raw transactions with the exact median or mode, and count the imputed fields."""
    history_df = history(
        spark,
        data_dir,
        "customer_id",
        "merchant_id",
        "amount",
        "description",
        "category",
    )
    return imputation.impute_missing(materialize(history_df), count_as="filled_count")


def fill_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate median or mode per column, for tables too large for exact aggregation."""
    return imputation.approximate_fill_values(
        table(spark, data_dir, "txn_history"), ["amount"], IMPUTED_STRING_COLUMNS
    )


def amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each amount to one of ten quantile bins of roughly equal size."""
    return features.with_amount_bin(history(spark, data_dir, "amount")).drop("amount")


def preprocess_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the processed table: cleaned text, temporal features, customer statistics and imputed values."""
    processed = preprocess(load_history(spark, data_dir), stop_words(spark, data_dir))
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/processed")
        .replace(processed)
        .read()
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new transactions with history to flag very small or very large amounts and new merchants."""
    history_df = history(spark, data_dir, "customer_id", "merchant_id", "amount")
    with_flags = features.with_fraud_patterns(
        new_transactions(spark, data_dir), history_df
    )
    return with_flags.select(
        "transaction_id", "amount_zscore", "is_large", "is_tiny", "is_new_merchant"
    )


def update_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build customer profiles from history, then incrementally merge inbox transactions in batches."""
    profiles = CustomerProfiles(spark, resolve_output_dir(spark, output_dir))
    profiles.start_from(
        history(spark, data_dir, "customer_id", "merchant_id", "amount")
    )
    for batch_no, batch_df in enumerate(
        split_into_range_batches(
            table(spark, data_dir, "txn_inbox"), "arrival_no", batches
        )
    ):
        profiles.merge(batch_df, f"inbox_{batch_no}")
    return profiles.read()


def sample_rows(
    spark: SparkSession, data_dir: str, size: int | None = 1_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of transactions in random order, or all of them if ``size`` is None."""
    history_df = load_history(spark, data_dir, "customer_id", "txn_date", "description")
    return sampling.sample_rows(
        history_df.distinct(), size, seed, total=history_df.count()
    )


def inject_fraud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate one labelled fraud case per 100 transactions to test detectors, and write their union with history."""
    history_df, row_count = materialize_with_count(history(spark, data_dir))
    fraud_cases = materialize(
        synthesis.generate_fraud_cases(history_df, row_count // 100, seed)
    )
    combined = table(spark, data_dir, "txn_history").unionByName(
        fraud_cases, allowMissingColumns=True
    )
    Table(spark, f"{resolve_output_dir(spark, output_dir)}/with_fraud").replace(
        combined
    )
    return fraud_cases


def synthesize_transactions(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate fully labelled synthetic rows matching the history's size, date range, customers and merchants."""
    columns = ("customer_id", "merchant_id", "txn_date", "amount", "category")
    history_df, row_count = materialize_with_count(history(spark, data_dir, *columns))
    start, end = history_df.agg(F.min("txn_date"), F.max("txn_date")).first()
    merchants = mode_per_group(history_df, "category", ["merchant_id"])
    period = (start or RUN_TIME, end or RUN_TIME)
    return synthesis.synthesize_transactions(
        features.amount_profiles(history_df), merchants, row_count, period, seed=seed
    )


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud rate and median time between transactions by weekday and hour."""
    return patterns.fraud_by_time_of_week(
        load_history(spark, data_dir, "customer_id", "txn_date", "is_fraud")
    )


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers' sequences of three spending categories and compute how often each ends in fraud."""
    history_df = load_history(
        spark, data_dir, "customer_id", "txn_date", "category", "is_fraud"
    )
    return patterns.category_sequences(history_df)


def velocity_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history under a rate limit of 100 transactions per customer per hour."""
    decisions = velocity.decide_admissions(
        history(spark, data_dir, "customer_id", "txn_date")
    )
    return velocity.with_remaining_quota(decisions).drop("txn_date")


def remaining_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's remaining quota under :func:`velocity_limit` at every hour boundary."""
    return velocity.hourly_quota(
        velocity.decide_admissions(history(spark, data_dir, "customer_id", "txn_date"))
    )
