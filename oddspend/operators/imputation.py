"""Missing value imputation: the median for numeric columns and the mode for string columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import NumericType, StringType

from oddspend.functions.numbers import finite
from oddspend.operators.quantiles import exact_quantiles
from oddspend.operators.relational import literal_table, mode_per_group, require_columns
from oddspend.session import run_concurrently


def impute_missing(
    df: DataFrame,
    numeric_cols: Sequence[str] | None = None,
    string_cols: Sequence[str] | None = None,
    count_as: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Impute null, NaN and infinite numbers with the exact median, and null strings with the mode.

    Defaults to all numeric and string columns except ``transaction_id``. Imputed numeric columns are cast to
    double. A column with no valid values stays null. ``count_as`` names an additional column holding the
    number of fields imputed in each row. ``approximate`` uses :func:`approximate_fill_values`.
    """
    numeric_cols, string_cols = _resolve_impute_columns(df, numeric_cols, string_cols)
    if approximate:
        stats = (
            approximate_fill_values(df, numeric_cols, string_cols)
            .filter("present_count > 0")
            .collect()
        )
        fill_values = {
            row.column_name: (
                row.fill_text if row.fill_number is None else row.fill_number
            )
            for row in stats
        }
    else:
        fill_values = compute_fill_values(df, numeric_cols, string_cols)
    cleaned_cols = {name: _number(name) for name in numeric_cols} | {
        name: col(name) for name in string_cols
    }
    imputed_cols = {
        name: coalesce(value, lit(fill_values.get(name)))
        for name, value in cleaned_cols.items()
    }
    if count_as:
        imputed_cols[count_as] = sum(
            (cleaned_cols[name].isNull().cast("int") for name in fill_values), lit(0)
        )
    return df.withColumns(imputed_cols)


def compute_fill_values(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> dict[str, float | str]:
    """Return the exact median or mode of each column that has at least one valid value."""

    def collect_medians() -> list[Row]:
        return exact_quantiles(
            _unpivot_numeric_columns(df, numeric_cols),
            "number",
            {"median": 0.5},
            ["column_name"],
        ).collect()

    modes = mode_per_group(
        _unpivot_string_columns(df, string_cols), "text", ["column_name"]
    )
    return dict(
        chain(*run_concurrently(df.sparkSession, collect_medians, modes.collect))
    )


def approximate_fill_values(
    df: DataFrame,
    numeric_cols: Sequence[str] | None = None,
    string_cols: Sequence[str] | None = None,
    error: float = 0.001,
) -> DataFrame:
    """Return one row per column with its missing count, present count and a fill value from a bounded-size sketch.

    ``error`` bounds the median's rank error and the mode's count error, as a fraction of the number of values.
    The full set of distinct values is never shuffled, so this scales to columns with billions of them.
    """
    numeric_cols, string_cols = _resolve_impute_columns(df, numeric_cols, string_cols)

    def build_count_exprs(column: str) -> list[Column]:
        return [
            count_if(col(column).isNull()).alias("missing_count"),
            count(column).alias("present_count"),
        ]

    median = percentile_approx("number", 0.5, int(10 / error)).alias("fill_number")
    medians = (
        _unpivot_numeric_columns(df, numeric_cols)
        .groupBy("column_name")
        .agg(*build_count_exprs("number"), median)
    )
    unpivoted_df = _unpivot_string_columns(df, string_cols)
    modes = unpivoted_df.groupBy("column_name").agg(*build_count_exprs("text"))
    modes = modes.join(
        _approximate_modes(unpivoted_df, int(1 / error)), "column_name", "left"
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit([*numeric_cols, *string_cols])).alias("column_name")
    )
    stats = names_df.join(
        medians.unionByName(modes, allowMissingColumns=True), "column_name", "left"
    )
    return stats.fillna(0, ["missing_count", "present_count"])


def _approximate_modes(unpivoted_df: DataFrame, num_counters: int) -> DataFrame:
    """Estimate each column's mode by merging per-task Misra-Gries sketches.

    Merged counts are underestimated by less than ``1 / num_counters`` of the number of values.
    """

    def build_sketches(batches):
        sketches = {}
        for batch in batches:
            for name, values in batch.groupby("column_name")["text"]:
                counts = values.value_counts()
                counts = (
                    counts.add(sketches[name], fill_value=0)
                    if name in sketches
                    else counts
                )
                top = counts.nlargest(num_counters + 1)
                sketches[name] = (
                    top.iloc[:num_counters] - top.iloc[-1]
                    if len(top) > num_counters
                    else top
                )
        for name, counts in sketches.items():
            yield counts.astype("int64").rename_axis("text").reset_index(
                name="rows"
            ).assign(column_name=name)

    sketches = unpivoted_df.dropna().mapInPandas(
        build_sketches, "column_name string, text string, rows long"
    )
    totals = sketches.groupBy("column_name", "text").agg(
        (-F.sum("rows")).alias("rarity")
    )
    return totals.groupBy("column_name").agg(
        F.min(struct("rarity", "text"))["text"].alias("fill_text")
    )


def _resolve_impute_columns(
    df: DataFrame, numeric_cols: Sequence[str] | None, string_cols: Sequence[str] | None
) -> tuple[Sequence[str], Sequence[str]]:
    fields = [field for field in df.schema if field.name != "transaction_id"]
    if numeric_cols is None:
        numeric_cols = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
    if string_cols is None:
        string_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
    require_columns(df, [*numeric_cols, *string_cols])
    return numeric_cols, string_cols


def _number(name: str) -> Column:
    return finite(col(name).cast("double"))


def _unpivot_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return _unpivot(df, {name: _number(name) for name in names}, "number", "double")


def _unpivot_string_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return _unpivot(df, {name: col(name) for name in names}, "text", "string")


def _unpivot(
    df: DataFrame, columns: dict[str, Column], value_name: str, value_type: str
) -> DataFrame:
    """Unpivot to ``(column_name, value)`` rows so that a single scan and aggregation cover all columns."""
    if not columns:
        return literal_table(
            df.sparkSession, [], f"column_name string, {value_name} {value_type}"
        )
    wide_df = df.select(*(value.alias(name) for name, value in columns.items()))
    return wide_df.unpivot([], list(columns), "column_name", value_name)
