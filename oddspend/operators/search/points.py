"""Deduplicated vector tables.

Payments repeat the same text, so a third of a table may share one vector. Search and clustering work on
the distinct vectors only, in packed form, and their results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    getbit,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import DataType

from oddspend import limits
from oddspend.functions.matrices import PACKED_VECTOR, pack
from oddspend.functions.vectors import (
    DEFAULT_DIMENSION,
    EMBEDDING,
    fingerprint,
    vector_validation_error,
    vector_size,
)
from oddspend.operators.hot_keys import (
    HotValues,
    salted_join_lookup,
    hot_key_threshold,
    find_hot_values,
)
from oddspend.operators.relational import (
    top_n_per_group,
    mode_per_group,
    require_columns,
)
from oddspend.session import run_concurrently
from oddspend.sources.scratch import (
    materialize,
    materialize_with_sums,
    release,
    wide_rows,
)

VECTOR_KEY = "vector_key"
DEFAULT_LISTED_IDS = 32

_MAX_CACHED_KEYS = 100_000
_VECTORS_PER_BITMAP_WORD = 16
_MAX_BITMAP_WORDS = 1 << 19


@dataclass(frozen=True)
class Queries:
    """A set of ``count`` query rows for a neighbour search.

    ``members`` holds the rows with a ``vector_key`` in place of their embedding. ``vectors`` holds the
    deduplicated embeddings by key, and ``distinct`` is an upper bound on their count.
    """

    members: DataFrame
    vectors: DataFrame
    distinct: int
    count: int

    def spread(self, per_vector: DataFrame) -> DataFrame:
        """Join ``per_vector`` back to every row on ``vector_key``, salting hot keys."""
        return salted_join_lookup(
            self.members, per_vector, VECTOR_KEY, self._hot_keys()
        ).drop(VECTOR_KEY)

    def _hot_keys(self) -> HotValues:
        is_small = self.count <= hot_key_threshold(
            self.members.sparkSession, self.count
        )
        return {} if is_small else find_hot_values(self.members, VECTOR_KEY)


@dataclass(frozen=True)
class Points(Queries):
    """Rows with unique ids, usable both as queries and as a search corpus.

    Each distinct vector stores its row count (``weight``) and up to ``listed`` of its smallest ``ids``,
    which is enough for any search with ``k <= listed``. Points partitioned into cells have ``centres``
    and a ``cell`` per vector. Quantised points have a ``codebook`` and use their codes as keys.
    """

    id_column: str
    listed: int
    centres: np.ndarray | None = None
    codebook: np.ndarray | None = None

    @property
    def id_type(self) -> DataType:
        return self.members.schema[self.id_column].dataType

    def listing(self, max_ids: int) -> Points:
        """Return these points with up to ``max_ids`` ids per vector."""
        if max_ids <= self.listed:
            return replace(
                self,
                vectors=self.vectors.withColumn("ids", F.slice("ids", 1, max_ids)),
                listed=max_ids,
            )
        truncated = self.vectors.filter(col("weight") > self.listed).drop(
            "weight", "ids"
        )
        expanded = materialize(
            with_weight_and_ids(
                truncated.dropDuplicates([VECTOR_KEY]),
                self.members,
                self.id_column,
                max_ids,
            )
        )
        vectors = self.vectors.join(expanded, VECTOR_KEY, "left_anti").unionByName(
            expanded
        )
        return replace(self, vectors=vectors, listed=max_ids)

    def _hot_keys(self) -> HotValues:
        threshold = hot_key_threshold(self.members.sparkSession, self.count)
        if self.count - self.distinct < threshold:
            return {}
        hot_key_counts = (
            self.vectors.filter(col("weight") > threshold)
            .select(VECTOR_KEY, "weight")
            .collect()
        )
        return {bytes(key): weight / threshold for key, weight in hot_key_counts}


def as_queries(df: DataFrame, dimension: int = DEFAULT_DIMENSION) -> Queries:
    """Build ``Queries`` from the rows whose embedding is ``dimension`` finite values. ``df`` is scanned only once."""
    keyed, (vector_count, row_count) = _take_in(df, dimension)
    return _deduplicate_vectors(keyed, vector_count, row_count)


def as_points(
    df: DataFrame,
    id_column: str = "transaction_id",
    dimension: int = DEFAULT_DIMENSION,
    listed: int = DEFAULT_LISTED_IDS,
) -> Points:
    """Build ``Points`` from the rows whose embedding is ``dimension`` finite values, dropping duplicate rows.

    If most vectors in a large table occur only once, those are read from the initial materialization without a shuffle.
    """
    require_columns(df, [id_column, EMBEDDING])
    keyed, (vector_count, row_count) = _take_in(
        df.select(id_column, EMBEDDING), dimension
    )
    intermediates = [keyed]
    if vector_count > limits.TILE_ROWS.of(df.sparkSession):
        unique_rows, candidates, bitmap = _split_possible_duplicates(
            keyed, vector_count
        )
        if 2 * (unique_count := unique_rows.count()) >= vector_count:
            deduplicated = build_points(
                _deduplicate_vectors(
                    candidates, vector_count - unique_count, row_count - unique_count
                ),
                id_column,
                listed,
            )
            return _append_unique_rows(deduplicated, unique_rows, unique_count)
        intermediates.append(bitmap)
    points = build_points(
        _deduplicate_vectors(keyed, vector_count, row_count), id_column, listed
    )
    release(*intermediates)
    return points


def build_points(queries: Queries, id_column: str, listed: int) -> Points:
    """Deduplicate the rows and attach each vector's row count and smallest ids."""
    members = materialize(queries.members.distinct())
    aggregated = with_weight_and_ids(queries.vectors, members, id_column, listed)
    with wide_rows(aggregated.sparkSession):
        vectors, (distinct_count, row_count) = materialize_with_sums(
            aggregated, lit(1), col("weight")
        )
    return Points(members, vectors, distinct_count, row_count, id_column, listed)


def run_searches(points: Points, *searches: Callable[[], Any]) -> tuple:
    """Run independent searches over the points and return their results.

    Each search copies the vectors, so they run concurrently only if a single search would leave cores idle.
    """
    spark = points.vectors.sparkSession
    if (
        points.distinct
        > limits.CHUNK_ROWS.of(spark) * spark.sparkContext.defaultParallelism
    ):
        return tuple(search() for search in searches)
    return run_concurrently(spark, *searches)


def filter_valid_vectors(
    df: DataFrame, dimension: int = DEFAULT_DIMENSION
) -> DataFrame:
    require_columns(df, [EMBEDDING])
    return df.filter(vector_validation_error(df, dimension).isNull())


def with_weight_and_ids(
    vectors: DataFrame, members: DataFrame, id_column: str, listed: int
) -> DataFrame:
    """Add each distinct vector's ``weight`` and smallest ``ids``. Duplicates are reduced map-side before the shuffle."""
    weight = F.count("*").alias("weight")
    by_key = members.groupBy(VECTOR_KEY)
    if listed == 1:
        aggregates = by_key.agg(weight, array(F.min(id_column)).alias("ids"))
    else:
        smallest_ids = top_n_per_group(
            members.select(VECTOR_KEY, id_column), [VECTOR_KEY], [id_column], listed
        )
        ids = smallest_ids.groupBy(VECTOR_KEY).agg(
            sort_array(collect_list(id_column)).alias("ids")
        )
        aggregates = by_key.agg(weight).hint("merge").join(ids, VECTOR_KEY)
    # All inputs are already partitioned by the join key, so the sort-merge join needs no extra shuffle.
    return vectors.hint("merge").join(aggregates, VECTOR_KEY)


def infer_dimension(df: DataFrame) -> int:
    """Return the most frequent size among the non-empty embeddings, choosing the smallest on ties."""
    require_columns(df, [EMBEDDING])
    sizes = df.select(vector_size(df).alias("size")).filter("size > 0")
    return mode_per_group(sizes, "size").collect()[0][0] or DEFAULT_DIMENSION


def _take_in(df: DataFrame, dimension: int) -> tuple[DataFrame, list[int]]:
    """Materialize the valid rows with their vector keys. Also return the stored vector count and the row count."""
    valid_rows = filter_valid_vectors(df, dimension).withColumn(
        VECTOR_KEY, fingerprint(EMBEDDING)
    )
    keyed = valid_rows.withColumn(EMBEDDING, _pack_if_unseen(VECTOR_KEY, EMBEDDING))
    with wide_rows(df.sparkSession):
        return materialize_with_sums(keyed, isnotnull(EMBEDDING).cast("int"), lit(1))


def _deduplicate_vectors(
    keyed: DataFrame, vector_count: int, row_count: int
) -> Queries:
    # Vectors are already deduplicated within each task, so sorting them before the shuffle would only cause spills.
    vectors = (
        keyed.select(VECTOR_KEY, EMBEDDING)
        .dropna()
        .repartition(VECTOR_KEY)
        .dropDuplicates([VECTOR_KEY])
    )
    return Queries(keyed.drop(EMBEDDING), vectors, vector_count, row_count)


def _split_possible_duplicates(
    keyed: DataFrame, vector_count: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows with a definitely unique vector, duplicate candidates, and the materialized bitmap used to split them.

    The bitmap is a bounded-size, single-hash Bloom filter over the duplicated keys.
    """
    num_words = min(vector_count // _VECTORS_PER_BITMAP_WORD + 1, _MAX_BITMAP_WORDS)
    key_hash = xxhash64(VECTOR_KEY)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    duplicate_keys = keyed.groupBy(VECTOR_KEY).count().filter("count > 1")
    bitmap = materialize(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(bits.alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    unique_rows, candidates = (
        keyed.join(broadcast(bitmap), is_bit_set, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, candidates, bitmap


def _append_unique_rows(points: Points, rows: DataFrame, row_count: int) -> Points:
    """Append ``row_count`` rows, each with a unique vector, to the points."""
    id_array = array(points.id_column)
    ids = id_array if points.listed == 1 else array_compact(id_array)
    vectors = rows.select(
        VECTOR_KEY, EMBEDDING, lit(1).cast("long").alias("weight"), ids.alias("ids")
    )
    return replace(
        points,
        members=points.members.unionByName(rows.drop(EMBEDDING)),
        vectors=points.vectors.unionByName(vectors),
        distinct=points.distinct + row_count,
        count=points.count + row_count,
    )


def _pack_if_unseen(key: str, vector_column: str) -> Column:
    """Return the packed vector, or null if the task recently emitted one with the same key."""

    @arrow_udf(PACKED_VECTOR)
    def pack_new(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        seen = pa.array([], pa.binary())
        for keys, vectors in batches:
            keys = keys.cast(seen.type)
            all_keys = pa.concat_arrays([seen, keys])
            is_new = pc.index_in(keys, all_keys).to_numpy() == np.arange(
                len(seen), len(all_keys)
            )
            seen = pa.concat_arrays([seen, keys.filter(is_new)])[-_MAX_CACHED_KEYS:]
            yield pack(vectors.filter(is_new)).take(
                pa.array(np.cumsum(is_new) - 1, mask=~is_new)
            )

    return pack_new.asNondeterministic()(key, vector_column)
