"""Masking and encryption of sensitive columns. Columns missing from the DataFrame are skipped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from oddspend.functions.privacy import decrypt, encrypt, mask, try_decrypt

# Columns treated as sensitive by default.
SENSITIVE_COLUMNS = ("credit_card", "ssn", "password", "account_number", "api_key")


def mask_columns(
    df: DataFrame, columns: Sequence[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Mask all but the last four characters of each value."""
    return _transform_columns(df, columns, mask)


def encrypt_columns(
    df: DataFrame, key: bytes, columns: Sequence[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Encrypt columns with AES-GCM using a key of 16, 24 or 32 bytes."""
    key_subquery = key_as_subquery(df.sparkSession, key)
    return _transform_columns(df, columns, lambda value: encrypt(value, key_subquery))


def decrypt_columns(
    df: DataFrame,
    key: bytes,
    columns: Sequence[str] = SENSITIVE_COLUMNS,
    strict: bool = True,
) -> DataFrame:
    """Decrypt columns. A wrong key or tampered value fails the job, or yields null if ``strict`` is False."""
    key_subquery = key_as_subquery(df.sparkSession, key)
    return _transform_columns(
        df,
        columns,
        lambda value: (decrypt if strict else try_decrypt)(value, key_subquery),
    )


def key_as_subquery(spark: SparkSession, key: bytes) -> Column:
    """Return the key as a scalar subquery. A literal would expose it in query plans and event logs."""
    if len(key) not in (16, 24, 32):
        raise ValueError("An AES key has 16, 24 or 32 bytes")
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: transform(col(name).cast("string"))
            for name in columns
            if name in df.columns
        }
    )
