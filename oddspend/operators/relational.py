"""Column validation, skew-resistant joins and top-n selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Up to this many rows per group, Spark's map-side limit keeps a skewed group small enough for one task.
_UNSALTED_LIMIT = 128
_SALT_BUCKETS = 64


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    """Return the named column if it exists in ``df``, otherwise ``default``."""
    return col(name) if name in df.columns else default


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    if not rows:
        return (
            spark.range(0)
            .select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def combine_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row aggregates into one row, computing both concurrently."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small config table. If it exceeds ``max_rows``, raise without fetching the remaining rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def compute_checksum(df: DataFrame) -> str:
    """Return a checksum of the values, row count and schema of ``df`` that is independent of row order."""
    values = [
        to_json(df[i]) if "<" in dtype else df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
    ]
    row_hash = xxhash64(*values, *map(isnull, values))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).collect()[0]
    return f"{row_count} rows of {df.schema.simpleString()} that sum to {hash_sum}"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed partitions
    across tasks. Skew handling only applies to a join directly above two shuffles, which rules out a join to an
    unmaterialized aggregate. Using a derived join key forces a separate shuffle on each side.
    """
    if not nulls_match:
        lookup = lookup.dropna(subset=list(keys))
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_join_key", join_key).drop(*keys)
    return (
        df.withColumn("_join_key", join_key)
        .join(keyed_lookup, "_join_key", how)
        .drop("_join_key")
    )


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in ``batch``.

    Spark broadcasts the keys of a batch that it measures as small, so a large existing table is only
    scanned. An outer or anti join from the batch to that table would shuffle the entire table.
    """
    return existing.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def find_new_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``. Keys must be unique within the batch."""
    return batch.join(
        filter_by_batch_keys(existing.select(*keys), batch, keys),
        list(keys),
        "left_anti",
    )


def deterministic_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Hash the row's content to a salt in ``[0, num_buckets)``, so that task retries produce the same value."""
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return pmod(xxhash64(*hashable_columns), lit(num_buckets)).cast("int")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column`` if given.

    Each task keeps only its local top rows per group before the shuffle. For large ``n``, a salted pass
    reduces each group first.
    """

    def keep_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("_place", row_number).filter(col("_place") <= n)

    if n > _UNSALTED_LIMIT:
        df = keep_top_n(df, *keys, deterministic_salt(df, _SALT_BUCKETS)).drop("_place")
    top_rows = keep_top_n(df, *keys)
    return (
        top_rows.withColumnRenamed("_place", rank_column)
        if rank_column
        else top_rows.drop("_place")
    )


def mode_per_group(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per group, breaking ties by the smallest value."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
    )
    mode = F.min(struct((-col("_rows")).alias("rarity"), col(column).alias("value")))
    return counts.groupBy(*keys).agg(mode["value"].alias(column))
