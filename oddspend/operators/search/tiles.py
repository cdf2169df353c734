"""Co-locates query vectors and corpus vectors in tasks of bounded size.

The corpus is divided into blocks, and each query is routed to the blocks that may contain its neighbours. A
block with too many vectors on either side is split into a grid of tiles, so skew in the corpus or the queries
cannot overload a task. Each task compares its tile by matrix multiplication and emits only the requested results.

Shuffling a grid replicates each side once per split of the other, so disk usage is proportional to the pair count.
Large searches instead materialize each side once, in *chunks* of a few thousand vectors, and cross join the chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    floor,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddspend import limits
from oddspend.functions.matrices import chunks
from oddspend.functions.numbers import constant_array
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.relational import deterministic_salt
from oddspend.sources.scratch import (
    materialize,
    materialize_partitions,
    release,
    wide_rows,
)

BLOCK = "_block"
VISITS = "_visits"
# Queries with a home block get a BIDIRECTIONAL flag in each tile, true if the tile belongs to a different block.
HOME_BLOCK = "_home"
BIDIRECTIONAL = "both_ways"
# Within a block, rows with the same locality key are close to each other and are kept in the same chunk.
LOCALITY = "_locality"
# Takes a tile's queries and corpus rows, and yields its results in batches.
TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]
# Merges the results for the same queries from two parts of the corpus.
MergeFunction = Callable[[pa.Table, pa.Table], pa.Table]

_TILE = "_tile"
_IS_QUERY = "_is_query"
_STRIP = "_strip"
_MAX_TASKS = 200_000
# Cost is measured in pair comparisons. Sending a query to a tile and returning its results costs a few thousand.
_PAIRS_PER_SECOND = 1e8
_PAIRS_PER_VISIT = 3e3
_MIN_PAIRS_PER_TASK = 4e6
# Cost of replicating a query relative to a corpus vector. It is higher because the query's results must be merged.
_QUERY_COST = 4
# Shuffle tiles if the replication factor is within this limit, or if they cover less than this fraction of all pairs.
_MAX_REPLICATION = 2
_MIN_CROSS_JOIN_FRACTION = 0.02
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Routes:
    """A routing plan: the corpus with block ids, the queries with their target blocks, and row counts per block.

    ``query_total`` is the number of queries. It is omitted when queries rarely share the same target blocks.
    ``query_copies`` and ``corpus_copies`` are materialized tables to release once that side is stored in chunks.
    ``prepare`` is applied once to each stored chunk, to precompute data that all of its comparisons reuse.
    """

    queries: DataFrame
    corpus: DataFrame
    query_counts: np.ndarray
    corpus_counts: np.ndarray
    query_total: int | None = None
    query_copies: tuple[DataFrame, ...] = ()
    corpus_copies: tuple[DataFrame, ...] = ()
    prepare: Callable[[pa.Table], pa.Table] | None = None


@dataclass(frozen=True)
class TileResults:
    """The output rows of all tiles, and an upper bound on the number of tiles per query."""

    rows: DataFrame
    tiles_per_query: int


def compare_in_tiles(
    routes: Routes, compare: TileFunction, schema: StructType, cumulative: bool = False
) -> TileResults:
    """Partition both sides into tiles and apply ``compare`` to each tile's queries and corpus rows.

    A ``cumulative`` function returns one row per query, in input order. The columns it adds are passed back with
    the query as running state for the task's next tile, and only the final result is emitted.
    """
    spark = routes.corpus.sparkSession
    tile_rows = limits.TILE_ROWS.of(spark)
    chunk_rows = limits.CHUNK_ROWS.of(spark)
    tasks_per_block = _estimate_tasks_per_block(
        routes, tile_rows, spark.sparkContext.defaultParallelism
    )
    shards, parts = _plan_tile_grids(routes, tasks_per_block, tile_rows)
    if _needs_cross_join(routes, shards, parts, tile_rows, min(chunk_rows, tile_rows)):
        return _compare_by_cross_join(
            routes, compare, schema, cumulative, tile_rows, min(chunk_rows, tile_rows)
        )
    if shards @ parts >= 2**31:
        raise ValueError(
            "This search needs too many tiles; probe cells, or raise spark.oddspend.tileRows"
        )
    num_tasks = int(
        np.clip(
            min(shards @ parts, 2 * math.ceil(round(tasks_per_block.sum(), 6))),
            1,
            _MAX_TASKS,
        )
    )
    arrow_schema = to_arrow_schema(schema)
    query_columns = routes.queries.drop(VISITS).columns
    corpus_columns = routes.corpus.columns

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the corpus rows, which sort first, then stream the queries against them in chunks."""
        corpus_batches = []
        for is_query, side_batches in groupby(
            batches, lambda batch: batch[_IS_QUERY][0].as_py()
        ):
            if not is_query:
                corpus_batches = [
                    batch.select(corpus_columns) for batch in side_batches
                ]
                continue
            for queries in _pieces(
                (batch.select(query_columns) for batch in side_batches), chunk_rows
            ):
                chunk_pairs = (
                    (0, queries, corpus)
                    for corpus in _pieces(corpus_batches, chunk_rows)
                )
                yield from _compare_chunks(
                    chunk_pairs, compare, arrow_schema, cumulative
                )
                pa.default_memory_pool().release_unused()

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            _split_by_tile_and_side(batches), lambda batch: batch[_TILE][0].as_py()
        ):
            yield from compare_tile(tile)

    tiles_df = _with_tile_ids(routes, shards, parts).repartitionById(num_tasks, _TILE)
    return TileResults(
        tiles_df.sortWithinPartitions(_TILE, _IS_QUERY).mapInArrow(
            compare_tiles, schema
        ),
        int(parts.sum()),
    )


def compare_by_scan(
    queries: DataFrame,
    corpus: DataFrame,
    corpus_size: int,
    compare: TileFunction,
    schema: StructType,
    merge: MergeFunction | None = None,
) -> TileResults:
    """Broadcast the queries and scan the corpus. The caller must check that the queries fit in a broadcast.

    With ``merge``, each task keeps one running result instead of emitting one per input batch.
    """
    spark = corpus.sparkSession
    tile_rows = limits.TILE_ROWS.of(spark)
    queries_bc = spark.sparkContext.broadcast(queries.toArrow())
    arrow_schema = to_arrow_schema(schema)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for result in compare(queries_bc.value, pa.Table.from_batches([batch]))
        )
        for result in results:
            yield from (reduce(merge, results, result) if merge else result).cast(
                arrow_schema
            ).to_batches()

    num_partitions = corpus.rdd.getNumPartitions()
    target_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(corpus_size / tile_rows)
    )
    if 2 * num_partitions <= target_partitions:
        corpus = corpus.repartition(target_partitions)
    return TileResults(
        corpus.mapInArrow(compare_batches, schema),
        corpus_size // tile_rows + num_partitions + 1,
    )


def explode_visits(queries: DataFrame) -> DataFrame:
    return queries.withColumn(BLOCK, explode(VISITS)).drop(VISITS)


def _needs_cross_join(
    routes: Routes,
    shards: np.ndarray,
    parts: np.ndarray,
    tile_rows: int,
    chunk_rows: int,
) -> bool:
    """Return whether a shuffle would replicate too many rows and a cross join has enough work to justify its reads."""
    corpus_total = routes.corpus_counts.sum()
    routed_rows = routes.query_counts.sum()
    if not routes.query_total or corpus_total <= tile_rows:
        return False
    shuffle_rows = routes.query_counts @ parts + routes.corpus_counts @ shards
    num_pairs = routes.query_counts @ routes.corpus_counts
    min_pairs = max(
        routed_rows * chunk_rows / 2,
        _MIN_CROSS_JOIN_FRACTION * routes.query_total * corpus_total,
    )
    return (
        shuffle_rows > _MAX_REPLICATION * (routes.query_total + corpus_total)
        and num_pairs >= min_pairs
    )


def _compare_by_cross_join(
    routes: Routes,
    compare: TileFunction,
    schema: StructType,
    cumulative: bool,
    tile_rows: int,
    chunk_rows: int,
) -> TileResults:
    """Cross join the chunks. Each task buffers a query shard and streams a part of the corpus against it."""
    num_tasks = (
        _TASKS_PER_CORE * routes.corpus.sparkSession.sparkContext.defaultParallelism
    )
    shards = max(
        math.ceil(routes.query_total / tile_rows),
        min(math.ceil(routes.query_total / chunk_rows), 2 * num_tasks),
    )
    # With enough shards, every task reads the whole corpus, so a query's results need no merging.
    parts = max(num_tasks // shards, 1)
    arrow_schema = to_arrow_schema(schema)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_pairs = (
            (chunk_id.as_py(), _from_bytes(queries), _from_bytes(corpus))
            for batch in batches
            for chunk_id, queries, corpus in zip(*batch.columns)
        )
        return _compare_chunks(chunk_pairs, compare, arrow_schema, cumulative)

    with wide_rows(routes.corpus.sparkSession):
        queries = materialize_partitions(
            _build_query_chunks(routes, shards, chunk_rows)
        )
        release(*routes.query_copies)
        corpus = (
            _materialize_corpus_chunks(routes, tile_rows, chunk_rows)
            .coalesce(parts)
            .hint("shuffle_replicate_nl")
        )
        release(*routes.corpus_copies)
    # Spark streams the left side of a cross join and buffers a partition of the right side.
    pairs_df = corpus.join(queries, array_contains(VISITS, col(BLOCK)))
    return TileResults(
        pairs_df.select("number", "queries", "corpus").mapInArrow(
            compare_pairs, schema
        ),
        parts,
    )


def _materialize_corpus_chunks(
    routes: Routes, tile_rows: int, chunk_rows: int
) -> DataFrame:
    """Materialize one row per chunk of each block, in separate files so that chunks are read one at a time.

    Multiple blocks are first shuffled so that no two share a partition. A single block is chunked without a shuffle.
    """
    corpus = routes.corpus
    prepare = routes.prepare
    split_counts = np.ceil(routes.corpus_counts / tile_rows).clip(1)

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches, chunk_rows):
            block = pa.array([chunk[BLOCK][0].as_py()], pa.int32())
            yield pa.record_batch(
                {
                    BLOCK: block,
                    "corpus": _to_bytes(prepare(chunk) if prepare else chunk),
                }
            )

    num_partitions = int(split_counts.sum())
    schema = f"{BLOCK} int, corpus binary"
    partition_id = _lookup_by_block(
        np.cumsum(split_counts) - split_counts
    ) + deterministic_salt(corpus.drop(EMBEDDING), _lookup_by_block(split_counts))
    if LOCALITY in corpus.columns:
        partitioned_df = (
            corpus.coalesce(num_partitions)
            if len(split_counts) == 1
            else corpus.repartitionById(num_partitions, partition_id)
        )
        chunks_df = partitioned_df.sortWithinPartitions(LOCALITY).mapInArrow(
            serialize_chunks, schema
        )
    elif len(split_counts) == 1:
        chunks_df = corpus.coalesce(num_partitions).mapInArrow(serialize_chunks, schema)
    else:
        partitioned_df = _pack_chunks(
            corpus.withColumn(_STRIP, partition_id), chunk_rows
        ).repartitionById(num_partitions, _STRIP)
        chunks_df = partitioned_df.mapInArrow(
            lambda batches: serialize_chunks(_unpack_chunks(batches)), schema
        )
    return materialize(chunks_df, maxRecordsPerFile="1")


def _pack_chunks(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Serialize rows by target partition in the stored chunk format, which compresses better than a shuffle does."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches, chunk_rows):
            chunk = chunk.sort_by(_STRIP)
            for partition_id, start, size in zip(
                *np.unique(
                    chunk[_STRIP].to_numpy(), return_index=True, return_counts=True
                )
            ):
                payload = _to_bytes(chunk.slice(start, size).drop_columns(_STRIP))
                yield pa.record_batch(
                    {_STRIP: pa.array([partition_id], pa.int32()), "parcel": payload}
                )

    return df.mapInArrow(pack_batches, f"{_STRIP} int, parcel binary")


def _unpack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.concat_tables(
            map(_from_bytes, batch["parcel"])
        ).combine_chunks().to_batches()


def _build_query_chunks(routes: Routes, shards: int, chunk_rows: int) -> DataFrame:
    """Return one row per query chunk, with a unique id and the union of its queries' target blocks.

    Queries with the same target blocks are grouped, so that each query chunk joins with few corpus chunks.
    """
    queries, prepare = routes.queries, routes.prepare

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches, chunk_rows):
            target_blocks = pa.array(
                [pc.unique(pc.list_flatten(chunk[VISITS])).to_numpy()],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                {
                    VISITS: target_blocks,
                    "queries": _to_bytes(prepare(chunk) if prepare else chunk),
                }
            )

    fanout_key = (
        col(HOME_BLOCK)
        if HOME_BLOCK in queries.columns
        else floor(log2(F.size(VISITS)))
    )
    locality_key = LOCALITY if LOCALITY in queries.columns else VISITS
    sort_keys = (
        fanout_key.desc(),
        locality_key,
        deterministic_salt(queries.drop(EMBEDDING, VISITS), 2**30),
    )
    chunks_df = queries.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chunks_df = chunks_df.mapInArrow(
        serialize_chunks, f"{VISITS} array<int>, queries binary"
    )
    return chunks_df.withColumn("number", monotonically_increasing_id())


def _compare_chunks(
    chunk_pairs: Iterable[tuple[int, pa.Table, pa.Table]],
    compare: TileFunction,
    schema: pa.Schema,
    cumulative: bool,
) -> Iterator[pa.RecordBatch]:
    """Compare ``(query chunk id, queries, corpus)`` tuples. A query chunk may be paired with many corpus chunks."""
    state_by_chunk = {}
    for chunk_id, queries, corpus in chunk_pairs:
        rows, block_queries = _queries_for_block(queries, corpus[BLOCK][0])
        if not cumulative:
            for result in compare(block_queries, corpus.drop_columns(BLOCK)):
                yield from result.cast(schema).to_batches()
            continue
        previous_rows, previous = state_by_chunk.get(
            chunk_id, (rows[:0], schema.empty_table())
        )
        for name in set(schema.names) - set(block_queries.column_names):
            block_queries = block_queries.append_column(
                name, previous[name].take(pc.index_in(rows, pa.array(previous_rows)))
            )
        (result,), is_unchanged = compare(
            block_queries, corpus.drop_columns(BLOCK)
        ), ~np.isin(previous_rows, rows)
        updated = pa.concat_tables([previous.filter(is_unchanged), result.cast(schema)])
        state_by_chunk[chunk_id] = (
            np.concatenate([previous_rows[is_unchanged], rows]),
            updated,
        )
    for _, result in state_by_chunk.values():
        yield from result.to_batches()


def _queries_for_block(
    queries: pa.Table, block: pa.Scalar
) -> tuple[np.ndarray, pa.Table]:
    """Return ``(row indices, queries)`` for the queries routed to ``block``."""
    rows = np.arange(len(queries))
    if VISITS in queries.column_names:
        target_blocks = queries[VISITS].combine_chunks()
        queries = queries.drop_columns(VISITS)
        rows = (
            pc.list_parent_indices(target_blocks)
            .filter(pc.equal(target_blocks.flatten(), block))
            .to_numpy()
        )
        queries = queries if len(rows) == len(queries) else queries.take(rows)
    if HOME_BLOCK in queries.column_names:
        queries = queries.append_column(
            BIDIRECTIONAL, pc.not_equal(queries[HOME_BLOCK], block)
        ).drop_columns(HOME_BLOCK)
    return rows, queries


def _split_by_tile_and_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so that each contains only one side of one tile."""
    for batch in batches:
        group_keys = 2 * batch[_TILE].to_numpy().astype(np.int64) + batch[
            _IS_QUERY
        ].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def _pieces(batches: Iterable[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Stream the rows in chunks of at most ``chunk_rows``. The last two are balanced to avoid a tiny final chunk."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= 2 * chunk_rows:
            yield pa.Table.from_batches(buffered)[:chunk_rows]
            buffered = pa.Table.from_batches(buffered)[chunk_rows:].to_batches()
    if num_rows := sum(map(len, buffered)):
        table = pa.Table.from_batches(buffered)
        yield from (
            table[rows]
            for rows in chunks(
                num_rows, math.ceil(num_rows / math.ceil(num_rows / chunk_rows))
            )
        )


def _to_bytes(piece: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, piece.schema, options=options) as writer:
        writer.write_table(piece.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()])


def _from_bytes(piece: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        piece.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _lookup_by_block(values: np.ndarray) -> Column:
    return get(constant_array(values.astype(int).tolist(), "int"), col(BLOCK))


def _estimate_tasks_per_block(
    routes: Routes, tile_rows: int, num_cores: int
) -> np.ndarray:
    """Estimate the fractional number of tasks that each block needs."""
    costs = (
        routes.query_counts
        * (routes.corpus_counts + _PAIRS_PER_VISIT)
        * (routes.corpus_counts > 0)
    )
    cost_per_task = max(costs.sum() / num_cores, _MIN_PAIRS_PER_TASK)
    if costs.min() < costs.max():
        # Smaller tasks even out skewed blocks, but must stay large enough to justify the scheduling overhead.
        cost_per_task = min(cost_per_task, max(cost_per_task / 3, _PAIRS_PER_SECOND))
    return costs / min(cost_per_task, tile_rows * (tile_rows + _PAIRS_PER_VISIT))


def _plan_tile_grids(
    routes: Routes, tasks_per_block: np.ndarray, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of query shards and corpus parts for each block, based on its estimated task count.

    Each side is replicated once per split of the other, so the larger side gets more splits.
    """
    ideal_parts = np.sqrt(
        tasks_per_block
        * routes.corpus_counts
        / np.maximum(_QUERY_COST * routes.query_counts, 1)
    )
    parts = 2 ** np.floor(np.log2(np.minimum(ideal_parts, tasks_per_block).clip(1)))
    parts = np.maximum(parts, np.ceil(routes.corpus_counts / tile_rows))
    shards = np.maximum(
        np.ceil(routes.query_counts / tile_rows), np.round(tasks_per_block / parts)
    )
    return shards * (tasks_per_block > 0), parts * (tasks_per_block > 0)


def _with_tile_ids(routes: Routes, shards: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Union both sides and assign tile ids.

    Each row is salted into one split of its own side and replicated to every split of the other.
    """
    split_counts = {
        "_shard": _lookup_by_block(shards),
        "_part": _lookup_by_block(parts),
    }

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.filter(split_counts[salt_col] > 0).withColumn(
            salt_col, deterministic_salt(df.drop(EMBEDDING), split_counts[salt_col])
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), split_counts[replica_col] - 1))
        )

    queries = salt_and_replicate(
        explode_visits(routes.queries), "_shard", "_part"
    ).withColumn(_IS_QUERY, lit(True))
    corpus = salt_and_replicate(routes.corpus, "_part", "_shard").withColumn(
        _IS_QUERY, lit(False)
    )
    tile_offset = _lookup_by_block(np.cumsum(shards * parts) - shards * parts)
    tile_id = tile_offset + col("_shard") * split_counts["_part"] + col("_part")
    return (
        queries.unionByName(corpus, allowMissingColumns=True)
        .withColumn(_TILE, tile_id)
        .drop(*split_counts)
    )
