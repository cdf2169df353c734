"""Skew-resistant lags, running totals and row numbers.

A plain window processes each group in a single task. These operators range-partition the rows into slices of
roughly equal size, regardless of the key and time distribution. Windows run within a slice, and only a few rows
or subtotals cross each boundary. The ordering must be ascending with no ties, and the input must be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    min_by,
    percentile_approx,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType

from oddspend import limits
from oddspend.functions.times import ISO_MICROS, epoch_micros
from oddspend.operators.relational import top_n_per_group

_SLICE = "_slice"
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8
_JSON_OPTIONS = {
    "timestampNTZFormat": ISO_MICROS,
    "timestampFormat": f"{ISO_MICROS}XXX",
}


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lags: Mapping[str, tuple[str, int]],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add a lag column within each group for every ``name: (column, offset)`` entry in ``lags``.

    For wide rows, set ``slice_rows`` below the session limit.
    """
    max_offset = max(offset for _, offset in lags.values())
    if max_offset > _SAMPLES_PER_SLICE:
        raise ValueError(f"A lag may reach back at most {_SAMPLES_PER_SLICE} rows")

    def add_lags(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumns(
            {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        )

    sort_columns = [*keys, *order_by]
    slice_id = _build_slice_id(df, sort_columns, slice_rows)
    if slice_id is None:
        return add_lags(df, *keys)
    sliced = df.withColumn(_SLICE, slice_id)
    projected = sliced.select(
        _SLICE,
        *dict.fromkeys([*sort_columns, *(column for column, _ in lags.values())]),
    )
    last_rows = top_n_per_group(
        projected, [_SLICE], [desc(column) for column in sort_columns], max_offset
    )
    overlap = last_rows.withColumns({_SLICE: col(_SLICE) + 1, "_carried": lit(True)})
    lagged = add_lags(
        sliced.unionByName(overlap, allowMissingColumns=True), _SLICE, *keys
    )
    return lagged.filter(col("_carried").isNull()).drop(_SLICE, "_carried")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running_sums: Mapping[str, Column],
    group_sums: Mapping[str, Column] | None = None,
    at_most: int | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add cumulative sums that include the current row (``running_sums``) and group totals (``group_sums``).

    ``at_most`` is a known upper bound on the row count; sampling is skipped if it fits in one slice.
    ``slice_rows`` lowers the slice size below the session limit.
    """
    group_sums = group_sums or {}
    sums = {**running_sums, **group_sums}
    fits_one_slice = at_most is not None and at_most <= limits.SLICE_ROWS.of(
        df.sparkSession
    )
    slice_id = (
        None if fits_one_slice else _build_slice_id(df, [*keys, *order_by], slice_rows)
    )
    partition_key = struct(
        (lit(0) if slice_id is None else slice_id).alias(_SLICE), *keys
    )
    sliced = df.withColumn("_piece", partition_key)

    slice_window = Window.partitionBy("_piece").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = sliced.withColumns(
        {
            name: F.sum(expr).over(
                full_window if name in group_sums else running_window
            )
            for name, expr in sums.items()
        }
    )
    if slice_id is None:
        return local_sums.drop("_piece")

    subtotals = sliced.groupBy("_piece").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    group_window = Window.partitionBy(*(col("_piece")[key] for key in keys)).orderBy(
        col("_piece")[_SLICE]
    )
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs = {name: F.sum(name).over(preceding_slices) for name in running_sums}
    offset_exprs |= {
        name: F.sum(name).over(all_slices) - col(name) for name in group_sums
    }
    offsets = subtotals.select(
        "_piece",
        count("*").over(all_slices).alias("_pieces"),
        struct(*(expr.alias(name) for name, expr in offset_exprs.items())).alias(
            "_outside"
        ),
    )
    # Safe to broadcast: at most one group spans each slice boundary, so there are at most two rows per boundary.
    joined = local_sums.join(
        broadcast(offsets.filter("_pieces > 1").drop("_pieces")), "_piece", "left"
    )
    totals = {
        name: col(name) + coalesce(col("_outside")[name], lit(0)) for name in sums
    }
    return joined.withColumns(totals).drop("_piece", "_outside")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole table if ``keys`` is empty."""
    return with_running_totals(
        df, keys, order_by, {output_column: lit(1)}, at_most=at_most
    )


def split_into_range_batches(
    df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` ranges of roughly equal size on a non-null numeric or timestamp column."""
    is_numeric = isinstance(df.schema[column].dataType, NumericType)
    range_key = col(column) if is_numeric else epoch_micros(column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(range_key, probabilities)).first()[0]
        if probabilities
        else None
    )
    batch_id = sum(
        ((range_key > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
    return [df.filter(batch_id == i) for i in range(num_batches)]


def _build_slice_id(
    df: DataFrame, columns: Sequence[str], slice_rows: int | None = None
) -> Column | None:
    """Build a slice ID expression that is non-decreasing in ``columns`` order, or None if one slice is enough.

    Boundaries are rows of a bounded sample, so every slice except the last contains at least as many rows as
    were sampled for it.
    """
    spark = df.sparkSession
    key = struct(*columns)
    max_slice_rows = limits.SLICE_ROWS.of(spark)
    stride = max(
        1, min(max_slice_rows, slice_rows or max_slice_rows) // _SAMPLES_PER_SLICE
    )
    sample_size = _SAMPLES_PER_SLICE * min(
        _MAX_SLICES, 4 * limits.shuffle_partitions(spark)
    )
    candidates = df.filter(pmod(xxhash64(lit("thin"), key), lit(stride)) == 0).select(
        key.alias("key")
    )
    sample = candidates.groupBy(
        pmod(xxhash64(lit("bin"), "key"), lit(sample_size))
    ).agg(min_by("key", xxhash64(lit("pick"), "key")).alias("key"))
    sorted_sample = (
        sample.orderBy("key")
        .limit(sample_size)
        .select(to_json("key", _JSON_OPTIONS))
        .collect()
    )
    json_bounds = [
        row[0]
        for row in sorted_sample[_SAMPLES_PER_SLICE - 1 : -1 : _SAMPLES_PER_SLICE]
    ]
    if not json_bounds:
        return None
    bounds_type = ArrayType(candidates.schema["key"].dataType)
    bounds = from_json(lit(f"[{','.join(json_bounds)}]"), bounds_type, _JSON_OPTIONS)
    binary_search_steps = lit(
        [2**power for power in reversed(range(len(json_bounds).bit_length()))]
    )
    return aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: when(get(bounds, acc + step - 1) < key, acc + step).otherwise(
            acc
        ),
    )
