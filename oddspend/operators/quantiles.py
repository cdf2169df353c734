"""Exact order statistics. Unlike Spark's ``percentile``, these never collect a group's values in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, isnotnull, when

from oddspend import limits
from oddspend.operators.ordering import with_running_totals
from oddspend.sources.scratch import materialize_with_count, materialize_with_sums


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute a linearly interpolated quantile per entry in ``probabilities`` for each group with non-null values."""

    def build_quantile(probability: float) -> Column:
        position = (col("_total") - 1) * probability
        low = _value_at_rank(floor(position) + 1)
        high = _value_at_rank(ceil(position) + 1)
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position - floor(position))
        )

    quantile_exprs = (
        build_quantile(float(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        _cumulative_value_counts(df, column, keys).groupBy(*keys).agg(*quantile_exprs)
    )


def materialize_with_quantile(
    df: DataFrame, column: str, probability: float
) -> tuple[DataFrame, float | None]:
    """Return the materialized ``df`` and an interpolated quantile of ``column`` (None if it has no non-null values).

    A quantile within one slice of either end of the sort order uses a top-n query instead of a full sort.
    """
    table, (count,) = materialize_with_sums(df, isnotnull(column).cast("int"))
    if not count:
        return table, None
    position = (count - 1) * probability
    is_desc = probability > 0.5
    ranks = [
        count - 1 - rank if is_desc else rank
        for rank in (math.floor(position), math.ceil(position))
    ]
    if max(ranks) >= limits.SLICE_ROWS.of(df.sparkSession):
        return (
            table,
            exact_quantiles(table, column, {"quantile": probability}).collect()[0][0],
        )
    rows = (
        table.select(column)
        .filter(isnotnull(column))
        .orderBy(column, ascending=not is_desc)
        .head(max(ranks) + 1)
    )
    low, high = (rows[rank][0] for rank in ranks)
    return table, (
        low if low == high else low + (high - low) * (position - math.floor(position))
    )


def equal_frequency_boundaries(
    df: DataFrame, column: str, num_bins: int
) -> list[float]:
    """Return the upper boundaries of ``num_bins`` equal-frequency bins, excluding that of the last bin."""
    if num_bins < 2:
        return []
    exprs = (
        _value_at_rank(expr(f"({i} * _total + {num_bins - 1}) div {num_bins}"))
        for i in range(1, num_bins)
    )
    return [
        bound
        for bound in _cumulative_value_counts(df, column, ()).agg(*exprs).collect()[0]
        if bound is not None
    ]


def _cumulative_value_counts(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct non-null value with its cumulative count (``_up_to``) and group total (``_total``)."""
    values = df.select(*keys, col(column).cast("double").alias("_value")).filter(
        "_value is not null"
    )
    counts, num_distinct = materialize_with_count(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("_rows"))
    )
    frequency = col("_rows")
    return with_running_totals(
        counts,
        keys,
        ["_value"],
        {"_up_to": frequency},
        {"_total": frequency},
        num_distinct,
    )


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("_up_to") >= rank, col("_value")))
