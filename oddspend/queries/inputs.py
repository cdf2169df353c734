"""Shared loaders and setup helpers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddspend.functions.text import clean_text
from oddspend.functions.vectors import DEFAULT_DIMENSION, EMBEDDING
from oddspend.operators.embedding import Encoder, embed_text
from oddspend.operators.relational import (
    collect_bounded,
    top_n_per_group,
    require_columns,
)
from oddspend.operators.search.points import (
    DEFAULT_LISTED_IDS,
    Points,
    Queries,
    as_points,
    as_queries,
)
from oddspend.session import run_concurrently
from oddspend.sources.alert_log import AlertLog
from oddspend.sources.embeddings import EmbeddingStore
from oddspend.sources.scratch import new_scratch_path, materialize
from oddspend.sources.vector_index import IndexSettings, VectorIndex

# Fixed timestamp used as the current time, so that query results are reproducible.
RUN_TIME = datetime(2025, 1, 15)
COSINE_INDEX = IndexSettings(dimension=DEFAULT_DIMENSION)

_MAX_STOP_WORDS = 100_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def load_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the raw transaction history with ``transaction_id`` and ``columns``, or all columns if none are given."""
    history_df = table(spark, data_dir, "txn_history")
    require_columns(history_df, ["transaction_id", *columns])
    return history_df.select("transaction_id", *columns) if columns else history_df


def history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the result of :func:`load_history` with duplicate rows removed."""
    return load_history(spark, data_dir, *columns).distinct()


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inbox by transaction ID, keeping the earliest arrival and dropping null IDs."""
    inbox_df = table(spark, data_dir, "txn_inbox").filter("transaction_id is not null")
    return top_n_per_group(inbox_df, ["transaction_id"], ["arrival_no"])


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    rows = collect_bounded(
        table(spark, data_dir, "stop_words"), _MAX_STOP_WORDS, "stop words"
    )
    return tuple(row.word for row in rows)


def load_cleaned_history(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    cleaned_description = clean_text("description", stop_words(spark, data_dir))
    history_df = history(spark, data_dir, *columns)
    require_columns(history_df, ["description"])
    return history_df.withColumn("cleaned_description", cleaned_description)


def load_stored_points(
    spark: SparkSession, data_dir: str, listed: int = DEFAULT_LISTED_IDS
) -> Points:
    return as_points(table(spark, data_dir, "txn_vectors"), listed=listed)


def load_new_and_stored_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[Queries, Points]:
    """Load the inbox vectors as queries and the stored vectors as the search corpus."""
    inbox_vectors_df = table(spark, data_dir, "inbox_vectors")
    return run_concurrently(
        spark,
        lambda: as_queries(inbox_vectors_df),
        lambda: load_stored_points(spark, data_dir),
    )


def save_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder, output_dir: str | None
) -> DataFrame:
    """Save the history rows and the embeddings of their cleaned descriptions, and return the embeddings."""
    store = EmbeddingStore(spark, resolve_output_dir(spark, output_dir))
    store.save_rows(load_cleaned_history(spark, data_dir))
    store.save_vectors(embed_text(store.rows.read(), encoder=encoder))
    return store.vectors.read()


def save_text_index(spark: SparkSession, data_dir: str, path: str) -> str:
    """Save an index of feature-hashed historical descriptions for scoring new transactions."""
    vectors_df = embed_text(
        load_cleaned_history(spark, data_dir, "description")
    ).select("transaction_id", EMBEDDING)
    VectorIndex.build(materialize(vectors_df), path, COSINE_INDEX)
    return path


def save_numbered_index(spark: SparkSession, data_dir: str, path: str) -> str:
    """Save the stored vectors as a numbered index that incoming vectors can be appended to."""
    vectors_df = table(spark, data_dir, "txn_vectors").withColumn(
        "arrival_no", lit(None).cast("long")
    )
    VectorIndex.build(
        vectors_df, path, IndexSettings(dimension=DEFAULT_DIMENSION, numbered=True)
    )
    return path


def copy_alert_log(spark: SparkSession, data_dir: str, output_dir: str) -> AlertLog:
    """Create a copy of the alert log that a job can safely modify."""
    return AlertLog(spark, f"{output_dir}/alert_log").add_entries(
        table(spark, data_dir, "alert_log")
    )
