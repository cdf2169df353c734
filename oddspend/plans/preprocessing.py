"""Preprocess raw transactions into the input table for the detectors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from oddspend.functions.numbers import finite
from oddspend.functions.text import clean_text
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.features import with_customer_features
from oddspend.operators.imputation import impute_missing
from oddspend.operators.relational import require_columns
from oddspend.sources.scratch import materialize

REQUIRED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "txn_date",
    "amount",
    "description",
)
IMPUTED_STRING_COLUMNS = ("customer_id", "merchant_id", "description", "category")
SPENDING_FEATURES = (
    "amount",
    "day_of_week",
    "hour",
    "time_since_prev_tx",
    "amount_zscore",
    "merchant_frequency",
)
IMPUTED_NUMERIC_COLUMNS = (
    *SPENDING_FEATURES,
    "is_weekend",
    "customer_avg_amount",
    "customer_std_amount",
)


def preprocess(
    transactions: DataFrame,
    stop_words: Collection[str] = (),
    clean_descriptions: bool = True,
    approximate_fills: bool = False,
) -> DataFrame:
    """Add cleaned text, time features and customer statistics, then impute missing values.

    Duplicate rows count once. Features are computed before imputation, so imputed values never affect them.
    Timestamps, labels and unknown columns pass through without imputation.
    """
    require_columns(transactions, REQUIRED_COLUMNS)
    features = materialize(with_features(transactions))
    if clean_descriptions:
        # Add the cleaned text after computing the features to keep it out of their shuffle.
        input_columns = transactions.drop("cleaned_description").columns
        feature_columns = [
            name for name in features.columns if name not in transactions.columns
        ]
        features = features.select(
            *input_columns,
            clean_text("description", stop_words).alias("cleaned_description"),
            *feature_columns,
        )
    string_columns = [
        name for name in IMPUTED_STRING_COLUMNS if name in transactions.columns
    ]
    return impute_missing(
        features, IMPUTED_NUMERIC_COLUMNS, string_columns, approximate=approximate_fills
    )


def with_features(transactions: DataFrame) -> DataFrame:
    """Add the time, amount and merchant features without imputation. Unparseable dates become null."""
    date = col("txn_date").try_cast("timestamp_ntz")
    amount = finite(col("amount").try_cast("double"))
    return with_customer_features(
        transactions.withColumns({"txn_date": date, "amount": amount})
    )


def spending_vectors(transactions: DataFrame) -> DataFrame:
    """Return each transaction id with its imputed spending features as an ``embedding``."""
    features = materialize(
        with_features(transactions).select("transaction_id", *SPENDING_FEATURES)
    )
    imputed = impute_missing(features, SPENDING_FEATURES, ()).fillna(0.0)
    return imputed.select("transaction_id", array(*SPENDING_FEATURES).alias(EMBEDDING))
