"""Skew-aware windows and joins for DataFrames in which a few *hot* keys have too many rows for a single task.

Hot keys are detected by sampling. They affect only how the work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    sequence,
    when,
)

from oddspend import limits
from oddspend.operators.ordering import with_lags
from oddspend.operators.relational import join_lookup, deterministic_salt
from oddspend.sources.scratch import materialize

# Maps each hot key value to its load: its row count divided by the hot key threshold.
HotValues = Mapping[Hashable, float]

_SAMPLES_PER_HOT_VALUE = 64
_SALTS_PER_LOAD = 8


@dataclass(frozen=True)
class SkewAwareGroups:
    """A DataFrame separated by :meth:`split` into rows with ``ordinary`` keys and, if any, rows with ``hot`` keys.

    Ordinary groups are shuffled once, and all their features are windows over that partitioning. A hot group is
    never sent to a single task: its lags are computed over slices, and its aggregates are merged and joined back.
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_input: DataFrame | None = None

    @classmethod
    def split(cls, df: DataFrame, key: str, id_column: str) -> SkewAwareGroups:
        """Group by ``key`` and deduplicate on ``id_column``. Rows that share an id must be exact duplicates."""

        def repartition_and_deduplicate(input_df: DataFrame) -> DataFrame:
            return input_df.repartition(key).dropDuplicates([key, id_column])

        hot_values = find_hot_values(df, key)
        if not hot_values:
            return cls(key, repartition_and_deduplicate(df))
        is_hot = _null_safe_isin(key, hot_values)
        hot_df = materialize(df.filter(is_hot).dropDuplicates([id_column]))
        return cls(key, repartition_and_deduplicate(df.filter(~is_hot)), hot_df, hot_df)

    def with_lags(
        self, order_by: Sequence[str], lags: Mapping[str, tuple[str, int]]
    ) -> SkewAwareGroups:
        """Add a per-group lag column for each ``name: (column, offset)`` entry in ``lags``."""
        window = Window.partitionBy(self.key).orderBy(*order_by)
        ordinary = self.ordinary.withColumns(
            {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        return replace(
            self, ordinary=ordinary, hot=with_lags(self.hot, [self.key], order_by, lags)
        )

    def with_aggregates(
        self, aggregates: Mapping[str, Column], within: Sequence[str] = ()
    ) -> SkewAwareGroups:
        """Add aggregates of input columns to each row, grouped by the key and any ``within`` columns."""
        keys = [self.key, *within]
        window = Window.partitionBy(*keys)
        ordinary = self.ordinary.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        agg_df = self.hot_input.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        # Broadcast only when there is one row per hot key: the number of hot keys is bounded, but subgroups are not.
        agg_df = agg_df if within else broadcast(agg_df)
        return replace(
            self,
            ordinary=ordinary,
            hot=join_lookup(self.hot.drop(*aggregates), agg_df, keys, nulls_match=True),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def salted_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_values: HotValues | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Like ``join_lookup``, but salt hot keys to spread them across tasks, replicating their lookup rows per salt.

    Adaptive query execution splits a key only if it is large before the join. Salting also helps when the join
    itself inflates the rows.
    """
    hot_values = find_hot_values(df, key) if hot_values is None else hot_values
    if not hot_values:
        return join_lookup(df, lookup, [key], nulls_match=nulls_match)
    # Each key's salt count is proportional to its row count, so the lookup grows by only a few rows per task.
    exponents = {
        value: math.ceil(math.log2(load)) for value, load in hot_values.items()
    }
    num_salts = lit(1)
    for exponent in set(exponents.values()):
        matching_values = [
            value for value in hot_values if exponents[value] == exponent
        ]
        num_salts = when(
            _null_safe_isin(key, matching_values), _SALTS_PER_LOAD * 2**exponent
        ).otherwise(num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_salt", deterministic_salt(df, num_salts))
    return join_lookup(
        salted_df, replicated_lookup, [key, "_salt"], nulls_match=nulls_match
    ).drop("_salt")


def find_hot_values(df: DataFrame, column: str) -> HotValues:
    """Return the values, including null, whose row count estimated by sampling exceeds :func:`hot_key_threshold`."""
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_HOT_VALUE / limits.SLICE_ROWS.of(spark))
    counts = df.select(column).sample(fraction, seed=0).rollup(column)
    counts = counts.agg(
        grouping(column).alias("is_total"), (count("*") / fraction).alias("rows")
    )
    top = (
        counts.orderBy(desc("is_total"), desc("rows"))
        .limit(_max_hot_values(spark) + 1)
        .toArrow()
        .to_pylist()
    )
    threshold = hot_key_threshold(spark, top[0]["rows"] if top else 0)
    return {
        group[column]: group["rows"] / threshold
        for group in top[1:]
        if group["rows"] > threshold
    }


def hot_key_threshold(spark: SparkSession, total_rows: float) -> float:
    """Return the larger of the slice size and half the mean rows per task. At most two keys per task can exceed it."""
    return max(limits.SLICE_ROWS.of(spark), total_rows / _max_hot_values(spark))


def _max_hot_values(spark: SparkSession) -> int:
    return 2 * limits.shuffle_partitions(spark)


def _null_safe_isin(column: str, values: Collection) -> Column:
    non_null_values = [value for value in values if value is not None]
    return when(isnull(column), None in values).otherwise(
        col(column).isin(non_null_values)
    )
