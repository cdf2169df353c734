"""Monthly walk-forward backtest of how the nearest-neighbour detector would have performed in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, year, zeroifnull

from oddspend.functions.times import month_label
from oddspend.functions.vectors import DEFAULT_DIMENSION, EMBEDDING
from oddspend.operators.detectors.scores import DetectorSettings, score_distances
from oddspend.operators.evaluation import flag_measures
from oddspend.operators.relational import join_lookup, require_columns
from oddspend.operators.search.joins import nearest
from oddspend.operators.search.points import (
    VECTOR_KEY,
    Points,
    Queries,
    as_queries,
    with_weight_and_ids,
)
from oddspend.operators.search.selection import BEFORE, HITS
from oddspend.sources.scratch import materialize_with_count


def backtest_by_month(
    embedded: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    dimension: int = DEFAULT_DIMENSION,
) -> DataFrame:
    """Score each month against earlier months only, and return its flagged count and classification metrics.

    ``embedded`` must have one row per transaction. Rows without a timestamp or a valid vector are dropped. All months
    are scored in a single search, in which each query only matches occurrences of vectors from earlier months.
    """
    require_columns(embedded, ["txn_date", "is_fraud", EMBEDDING])
    month_columns = (12 * year("txn_date") + month("txn_date")).alias(
        BEFORE
    ), month_label("txn_date").alias("txn_month")
    transactions = as_queries(
        embedded.filter("txn_date is not null").select(
            *month_columns, "is_fraud", EMBEDDING
        ),
        dimension,
    )
    neighbors = _nearest_in_earlier_months(transactions, settings.neighbors)
    predictions = score_distances(neighbors, col(HITS)["distance"], settings).select(
        VECTOR_KEY, BEFORE, "is_anomalous"
    )

    metrics = flag_measures(coalesce("is_anomalous", lit(True)))
    by_month = join_lookup(
        transactions.members, predictions, [VECTOR_KEY, BEFORE]
    ).groupBy(BEFORE, "txn_month")
    monthly_metrics = by_month.agg(
        count("*").alias("txn_count"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    prior_months_window = Window.orderBy(BEFORE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return monthly_metrics.select(
        "txn_month",
        zeroifnull(F.sum("txn_count").over(prior_months_window)).alias("index_size"),
        "txn_count",
        col("num_anomalies").alias("flagged_count"),
        *("precision", "recall", "f1_score", "false_positive_rate"),
    )


def _nearest_in_earlier_months(transactions: Queries, k: int) -> DataFrame:
    """Find the nearest neighbours of each vector in every month after the first. Hit ids are month numbers."""
    # Among identical vectors, only the k oldest can appear in any query's k nearest neighbours.
    corpus_vectors = with_weight_and_ids(
        transactions.vectors, transactions.members, BEFORE, k
    )
    corpus = Points(
        transactions.members,
        *materialize_with_count(corpus_vectors),
        transactions.count,
        BEFORE,
        listed=k,
    )

    first_month = transactions.members.agg(F.min(BEFORE)).scalar()
    query_keys = (
        transactions.members.filter(col(BEFORE) > first_month)
        .select(VECTOR_KEY, BEFORE)
        .distinct()
    )
    queries = Queries(
        transactions.members,
        *materialize_with_count(query_keys.join(transactions.vectors, VECTOR_KEY)),
        transactions.count,
    )
    return nearest(queries, corpus, k)
