"""Routes each query to the corpus blocks it must be compared with.

Small searches compare all pairs. Large searches prune candidates: sparse vectors by shared nonzero elements,
dense vectors by distance bounds. These strategies are exact; only cell probing is approximate.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, lit, pmod, sequence
from pyspark.sql.types import StructType

from oddspend import limits
from oddspend.functions.matrices import (
    SPARSE_LAYOUT,
    chunks,
    from_matrix,
    nonzero_indices,
    squared_norms,
    to_matrix,
    normalize_rows,
)
from oddspend.functions.numbers import INFINITY
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.search.bunches import among_partners, with_bunches
from oddspend.operators.search.distances import SHARED_ELEMENT
from oddspend.operators.search.points import VECTOR_KEY, Points, Queries
from oddspend.operators.search.rings import partition_into_rings
from oddspend.operators.search.tiles import (
    BLOCK,
    BIDIRECTIONAL,
    HOME_BLOCK,
    LOCALITY,
    VISITS,
    MergeFunction,
    Routes,
    TileFunction,
    TileResults,
    compare_by_scan,
    compare_in_tiles,
    explode_visits,
)
from oddspend.session import run_concurrently
from oddspend.sources.scratch import materialize, release

_MIN_BLOCK_ROWS = 512
_ROWS_AT_ONCE = 256
# Routing by shared elements needs no pivots, so its pair-count threshold is lower by this factor.
_SPARSE_HEAD_START = 80
# Rings also concentrate a point's neighbours in few tiles, so the self-join threshold is lower by this factor.
_MUTUAL_HEAD_START = 16
# When bunches prune distant groups, pivots only provide locality, and adding more would not be worth the cost.
_PIVOTS_WITH_BUNCHES = 1_024


def compare(
    queries: Queries,
    corpus: Points,
    metric: str,
    function: TileFunction,
    schema: StructType,
    k: int | None = None,
    reach: Column | float = INFINITY,
    probes: Column | int | None = None,
    merge: MergeFunction | None = None,
) -> TileResults:
    """Apply ``function`` to tiles that together cover every relevant query-corpus pair.

    A pair is relevant if its distance is at most ``reach`` and, given ``k``, it is among the query's ``k`` nearest.
    With ``probes`` the search is approximate: each query searches only that many nearest cells. If ``merge`` is
    given to combine results, ``function`` must also be cumulative, as described in :func:`compare_in_tiles`.
    """
    spark = corpus.vectors.sparkSession
    can_broadcast = 0 < queries.distinct <= limits.BROADCAST_QUERIES.of(spark)
    if probes is not None and corpus.distinct:
        routes = _route_by_cells(queries, corpus, metric, probes)
    elif sparse_routes := _route_by_shared_elements(queries, corpus, metric, reach):
        routes = sparse_routes
    elif can_broadcast and corpus.distinct > limits.TILE_ROWS.of(spark):
        corpus_df = corpus.vectors.select(_tile_columns(corpus))
        return compare_by_scan(
            queries.vectors, corpus_df, corpus.distinct, function, schema, merge
        )
    else:
        routes = _route_by_bounds(
            queries, corpus, metric, k, reach
        ) or _route_all_pairs(queries, corpus)
    return compare_in_tiles(routes, function, schema, cumulative=merge is not None)


def compare_with_each_other(
    points: Points,
    radius: float,
    metric: str,
    function: TileFunction,
    schema: StructType,
    probes: int | None = None,
) -> DataFrame:
    """Apply ``function`` to self-join tiles that together cover every pair that can be within ``radius``.

    Both sides include their weight and smallest id. Each pair of blocks is compared in one direction only, which
    halves the work; ``both_ways`` flags the left rows whose pairs will not appear again with the sides swapped.
    """
    points = points.listing(1)
    one_way = replace(
        points,
        vectors=points.vectors.select(
            *_tile_columns(points), lit(False).alias(BIDIRECTIONAL)
        ),
    )
    if probes is not None and points.distinct:
        routes = _route_by_cells(one_way, points, metric, probes)
    else:
        routes = (
            _route_by_shared_elements(one_way, points, metric, radius)
            or _route_self_join_by_bounds(points, metric, radius)
            or _route_all_unordered_pairs(points)
        )
    if metric != "cosine":
        return compare_in_tiles(routes, function, schema).rows
    compare_candidates = partial(among_partners, compare=function, radius=radius)
    return compare_in_tiles(
        replace(routes, prepare=with_bunches), compare_candidates, schema
    ).rows


def is_large_and_sparse(queries: Queries, corpus: Points, metric: str) -> bool:
    """Return whether this is a sparse cosine search large enough to benefit from routing by shared elements."""
    spark = corpus.vectors.sparkSession
    has_many_pairs = (
        queries.distinct * corpus.distinct * _SPARSE_HEAD_START
        > limits.UNPRUNED_PAIRS.of(spark)
    )
    has_many_queries = 2 * queries.distinct > limits.BROADCAST_QUERIES.of(spark)
    if not (
        metric == "cosine"
        and corpus.codebook is None
        and has_many_pairs
        and has_many_queries
    ):
        return False
    return corpus.vectors.select(col(EMBEDDING)["layout"]).first()[0] == SPARSE_LAYOUT


def nearest_cells(corpus: Points, metric: str, probes: Column | int) -> Column:
    """Return the ``probes`` corpus cells whose centroids are nearest to the embedding, nearest first."""
    if corpus.centres is None:
        raise ValueError(
            "These points have no cells to probe; divide them into cells first"
        )
    centroids_bc = corpus.vectors.sparkSession.sparkContext.broadcast(corpus.centres)

    @arrow_udf("array<int>")
    def rank_cells(vectors: pa.Array, probe_counts: pa.Array) -> pa.Array:
        matrix = (
            normalize_rows(to_matrix(vectors))
            if metric == "cosine"
            else to_matrix(vectors)
        )
        half_norms = squared_norms(centroids_bc.value) / 2
        max_probes = min(probe_counts.to_numpy().max(), len(centroids_bc.value))
        ranked = np.empty((len(matrix), max_probes), np.int32)
        for rows in chunks(len(matrix), _ROWS_AT_ONCE):
            scores = half_norms - matrix[rows] @ centroids_bc.value.T
            top_cells = np.sort(
                np.argpartition(scores, max_probes - 1, axis=1)[:, :max_probes], axis=1
            )
            order = np.argsort(
                np.take_along_axis(scores, top_cells, axis=1), axis=1, kind="stable"
            )
            ranked[rows] = np.take_along_axis(top_cells, order, axis=1)
            # Among duplicate centroids only the first has vectors assigned, and argpartition may have picked others.
            ranked[rows, 0] = scores.argmin(axis=1)
        return from_matrix(ranked)

    return F.slice(rank_cells(EMBEDDING, lit(probes)), 1, probes)


def _tile_columns(corpus: Points) -> list[str]:
    return [
        name
        for name in (VECTOR_KEY, EMBEDDING, "weight", "ids")
        if name in corpus.vectors.columns
    ]


def _is_visiting_side(block: Column) -> Column:
    """Return whether the row's home block is the query side against ``block``, alternating by parity to balance load."""
    home_block = col(HOME_BLOCK)
    return (block == home_block) | (
        (block > home_block) == ((block + home_block) % 2 == 0)
    )


def _route_by_cells(
    queries: Queries, corpus: Points, metric: str, probes: Column | int
) -> Routes:
    cells, vectors = nearest_cells(corpus, metric, probes), corpus.vectors.withColumn(
        BLOCK, col("cell")
    )
    (routed_df, query_counts), corpus_counts = run_concurrently(
        vectors.sparkSession,
        lambda: _route_queries(queries.vectors, cells, len(corpus.centres)),
        lambda: _count_rows_per_block(vectors, len(corpus.centres)),
    )
    if not query_counts.all():
        # A saved index is partitioned by cell, so partition pruning skips the cells that no query probes.
        vectors = vectors.filter(
            f"cell in ({', '.join(map(str, [-1, *np.flatnonzero(query_counts)]))})"
        )
    corpus_df = vectors.select(*_tile_columns(corpus), BLOCK)
    return Routes(
        routed_df,
        corpus_df,
        query_counts,
        corpus_counts,
        queries.distinct,
        (routed_df,),
    )


def _route_by_shared_elements(
    queries: Queries, corpus: Points, metric: str, reach: Column | float
) -> Routes | None:
    """Route with one block per dimension, since vectors at a cosine distance below 1 share a nonzero dimension."""
    if (
        isinstance(reach, Column)
        or reach >= 1
        or not is_large_and_sparse(queries, corpus, metric)
    ):
        return None

    @arrow_udf("array<int>")
    def get_nonzero_indices(vectors: pa.Array) -> pa.Array:
        return nonzero_indices(vectors)

    corpus_df = corpus.vectors.select(
        *_tile_columns(corpus), explode(get_nonzero_indices(EMBEDDING)).alias(BLOCK)
    )
    # Spark would evaluate a deterministic UDF a second time just to filter out empty arrays.
    routed_df = queries.vectors.withColumn(
        VISITS, get_nonzero_indices.asNondeterministic()(EMBEDDING)
    )
    query_counts, corpus_counts = run_concurrently(
        routed_df.sparkSession,
        lambda: _count_rows_per_block(explode_visits(routed_df)),
        lambda: _count_rows_per_block(corpus_df),
    )
    common_blocks = slice(min(len(query_counts), len(corpus_counts)))
    corpus_df = corpus_df.withColumn(SHARED_ELEMENT, col(BLOCK))
    routes = Routes(
        routed_df, corpus_df, query_counts[common_blocks], corpus_counts[common_blocks]
    )
    return _keep_if_selective(routes, queries.distinct * corpus.distinct)


def _route_by_bounds(
    queries: Queries, corpus: Points, metric: str, k: int | None, reach: Column | float
) -> Routes | None:
    total_pairs = queries.distinct * corpus.distinct
    if (
        total_pairs <= limits.UNPRUNED_PAIRS.of(corpus.vectors.sparkSession)
        or corpus.codebook is not None
    ):
        return None
    rings = partition_into_rings(corpus, metric, k)
    routed_df, query_counts = _route_queries(
        queries.vectors, rings.blocks_in_reach(lit(reach)), len(rings.block_sizes)
    )
    corpus_df = rings.vectors.select(*_tile_columns(corpus), BLOCK)
    routes = Routes(
        routed_df,
        corpus_df,
        query_counts,
        rings.block_sizes,
        queries.distinct,
        (routed_df,),
        (rings.copy,),
    )
    return _keep_if_selective(routes, total_pairs)


def _route_self_join_by_bounds(
    points: Points, metric: str, radius: float
) -> Routes | None:
    """Route a self-join by distance bounds, using the later block of each pair as the query side.

    Later blocks have wider rings, and the bounds prune narrow rings far more often.
    """
    if points.distinct**2 / 2 * _MUTUAL_HEAD_START <= limits.UNPRUNED_PAIRS.of(
        points.vectors.sparkSession
    ):
        return None
    rings = partition_into_rings(
        points, metric, most_pivots=_PIVOTS_WITH_BUNCHES if metric == "cosine" else None
    )
    corpus_df = rings.vectors.select(
        *_tile_columns(points), BLOCK, col("pivot").alias(LOCALITY)
    )
    target_blocks = F.filter(
        rings.blocks_in_reach(lit(float(radius))),
        lambda block: block <= col(HOME_BLOCK),
    )
    routed_df, query_counts = _route_queries(
        corpus_df.withColumnRenamed(BLOCK, HOME_BLOCK),
        target_blocks,
        len(rings.block_sizes),
    )
    return Routes(
        routed_df,
        corpus_df,
        query_counts,
        rings.block_sizes,
        points.distinct,
        (routed_df,),
        (rings.copy,),
    )


def _route_all_pairs(queries: Queries, corpus: Points) -> Routes:
    routed_df = queries.vectors.withColumn(VISITS, array(lit(0)))
    corpus_df = corpus.vectors.select(*_tile_columns(corpus), lit(0).alias(BLOCK))
    return Routes(
        routed_df,
        corpus_df,
        np.array([queries.distinct]),
        np.array([corpus.distinct]),
        queries.distinct,
    )


def _route_all_unordered_pairs(points: Points) -> Routes:
    spark = points.vectors.sparkSession
    # Pairs within a block are compared twice, so split into a few blocks even if the table fits in one tile.
    min_blocks = min(points.distinct // _MIN_BLOCK_ROWS, 8)
    num_blocks = max(
        math.ceil(points.distinct / limits.TILE_ROWS.of(spark)), min_blocks, 1
    )
    corpus_df = points.vectors.select(
        *_tile_columns(points), pmod(F.hash(VECTOR_KEY), lit(num_blocks)).alias(BLOCK)
    )
    target_blocks = F.filter(sequence(lit(0), lit(num_blocks - 1)), _is_visiting_side)
    routed_df = corpus_df.withColumnRenamed(BLOCK, HOME_BLOCK).withColumn(
        VISITS, target_blocks
    )
    block_sizes = np.full(num_blocks, points.distinct / num_blocks)
    return Routes(
        routed_df,
        corpus_df,
        block_sizes * (num_blocks + 1) / 2,
        block_sizes,
        points.distinct,
    )


def _keep_if_selective(routes: Routes, total_pairs: float) -> Routes | None:
    max_fraction = limits.PRUNED_PERCENT.of(routes.corpus.sparkSession) / 100
    if routes.query_counts @ routes.corpus_counts <= total_pairs * max_fraction:
        return routes
    release(*routes.query_copies, *routes.corpus_copies)
    return None


def _route_queries(
    queries: DataFrame, target_blocks: Column, num_blocks: int
) -> tuple[DataFrame, np.ndarray]:
    routed_df = materialize(queries.withColumn(VISITS, target_blocks))
    return routed_df, _count_rows_per_block(explode_visits(routed_df), num_blocks)


def _count_rows_per_block(df: DataFrame, num_blocks: int = 1) -> np.ndarray:
    counts = df.groupBy(BLOCK).count().toArrow()
    return np.bincount(counts[BLOCK].to_numpy(), counts["count"].to_numpy(), num_blocks)
