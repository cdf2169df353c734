"""K-nearest-neighbour and radius joins.

Neighbours are ordered by distance rounded to 9 decimal places, then by id, so results do not depend on
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    rint,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from oddspend import limits
from oddspend.functions.numbers import INFINITY
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.search.distances import (
    DECIMAL_PLACES,
    validate_metric,
    distance_to,
)
from oddspend.operators.search.points import (
    VECTOR_KEY,
    Points,
    Queries,
    filter_valid_vectors,
)
from oddspend.operators.search.routing import (
    compare,
    compare_with_each_other,
    is_large_and_sparse,
)
from oddspend.operators.search.selection import (
    BEFORE,
    HITS,
    counts_in_tile,
    nearest_in_tile,
    nearest_of_both,
    pairs_in_tile,
)
from oddspend.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
    wide_rows,
)

_LISTS_PER_MERGE = 2_048


def nearest(
    queries: Queries,
    corpus: Points,
    k: int,
    metric: str = "cosine",
    probes: Column | int | None = None,
    kept: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``k`` nearest points for each distinct query as ``hits``, a sorted ``(rounded, id, distance)`` array.

    The search is exact unless ``probes`` limits it to the nearest cells or the corpus is quantised. Only the
    columns in ``kept`` are materialized and returned, so pass a summary expression if the full hits are not needed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return _materialize_if_large(
        queries,
        corpus,
        lambda: _search(queries, corpus.listing(k), k, metric, probes).select(*kept),
    )


def _materialize_if_large(
    queries: Queries, corpus: Points, search: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``search``, materializing it if large to avoid recomputation and release intermediate vector copies."""
    spark = corpus.vectors.sparkSession
    if queries.distinct * corpus.distinct <= limits.TILE_ROWS.of(
        spark
    ) * limits.CHUNK_ROWS.of(spark):
        return search()
    with wide_rows(spark):
        return materialize_and_clean_up(spark, search)


def _search(
    queries: Queries, corpus: Points, k: int, metric: str, probes: Column | int | None
) -> DataFrame:
    if probes is not None or not is_large_and_sparse(queries, corpus, metric):
        return _find_nearest(queries, corpus, k, metric, probes=probes)

    # Nearly every sparse vector has k neighbours with positive cosine similarity, and those are cheap to find.
    candidates = _find_nearest(
        queries, corpus, k, metric, reach=1 - 10.0**-DECIMAL_PLACES
    )
    is_resolved = get(HITS, k - 1)["rounded"] < 1
    return _resolve_with_fallback(
        queries,
        candidates,
        is_resolved,
        lambda unresolved: _find_nearest(unresolved, corpus, k, metric),
    )


def _resolve_with_fallback(
    queries: Queries,
    found: DataFrame,
    is_resolved: Column,
    fallback: Callable[[Queries], DataFrame],
) -> DataFrame:
    """Keep the results in ``found`` that satisfy ``is_resolved`` and run ``fallback`` for the remaining queries."""
    resolved = materialize(found.filter(is_resolved))
    unresolved, count = materialize_with_count(
        queries.vectors.join(resolved, resolved.drop(HITS).columns, "left_anti")
    )
    return resolved.union(
        fallback(replace(queries, vectors=unresolved, distinct=count))
    )


def with_neighbors(
    queries: Queries,
    corpus: Points,
    k: int = 10,
    metric: str = "cosine",
    probes: int | None = None,
    exclude_self: bool = False,
) -> DataFrame:
    """Add ``hits`` to every query row. ``exclude_self`` drops the hit that matches the row's own id."""
    results = queries.spread(
        nearest(
            select_keys_and_vectors(queries), corpus, k + exclude_self, metric, probes
        )
    )
    if not exclude_self:
        return results
    return results.withColumn(
        HITS,
        F.slice(F.filter(HITS, lambda hit: hit["id"] != col(corpus.id_column)), 1, k),
    )


def knn_join(
    queries: Queries,
    corpus: Points,
    k: int = 10,
    metric: str = "cosine",
    probes: int | None = None,
    exclude_self: bool = False,
) -> DataFrame:
    """Return one row per query row and neighbour, with ``neighbor_rank`` (1-based), ``neighbor_id`` and ``distance``."""
    return explode_hits(
        with_neighbors(queries, corpus, k, metric, probes, exclude_self)
    )


def explode_hits(found: DataFrame) -> DataFrame:
    return found.select("*", posexplode(HITS).alias("_place", "_hit")).select(
        *found.drop(HITS).columns,
        (col("_place") + 1).alias("neighbor_rank"),
        col("_hit.id").alias("neighbor_id"),
        "_hit.distance",
    )


def find_nearest_predecessors(
    points: Points, radii: DataFrame, k: int, metric: str = "cosine"
) -> DataFrame:
    """Return each point's id and its ``hits`` among the points with a smaller id.

    ``radii`` gives a search radius (``reach``) per ``vector_key``. Neighbours beyond it may be missed.
    """
    # Only the first k ids of a duplicated vector can appear in any top-k result.
    points = points.listing(k)
    rows = points.spread(
        points.vectors.select(VECTOR_KEY, EMBEDDING).join(radii, VECTOR_KEY, "left")
    )
    rows = rows.withColumnRenamed(points.id_column, BEFORE)
    queries = replace(points, vectors=rows, distinct=points.count)
    results = _find_nearest(
        queries, points, k, metric, reach=coalesce("reach", lit(INFINITY))
    )
    return results.select(col(BEFORE).alias(points.id_column), HITS)


def radius_join(points: Points, radius: float, metric: str = "cosine") -> DataFrame:
    """Return every unordered pair of distinct vectors at most ``radius`` apart, plus self-pairs.

    Each vector is identified by its smallest id and carries its row count, so duplicates are never expanded into pairs.
    """
    validate_metric(metric)
    match_type = (
        StructType()
        .add("other_id", points.id_type)
        .add("other_count", "long")
        .add("distance", "double")
    )
    schema = (
        StructType()
        .add("id", points.id_type)
        .add("count", "long")
        .add("partners", ArrayType(match_type))
    )
    find_pairs = partial(pairs_in_tile, radius=radius, metric=metric)
    matches = compare_with_each_other(points, radius, metric, find_pairs, schema)

    def select_by_id_order(first: str, second: str) -> Column:
        return when(col("id") <= col("other_id"), col(first)).otherwise(col(second))

    return matches.select("id", "count", inline("partners")).select(
        select_by_id_order("id", "other_id").alias("left_id"),
        select_by_id_order("other_id", "id").alias("right_id"),
        select_by_id_order("count", "other_count").alias("left_count"),
        select_by_id_order("other_count", "count").alias("right_count"),
        "distance",
    )


def count_within_radius(
    queries: Queries, corpus: Points, radius: float, metric: str = "cosine"
) -> DataFrame:
    """Count the points within ``radius`` of each distinct query without emitting pairs. Zero counts are omitted."""
    validate_metric(metric)
    schema = StructType().add(VECTOR_KEY, "binary").add("count", "long")
    count_matches = partial(counts_in_tile, radius=radius, metric=metric)

    def search() -> DataFrame:
        tile_counts = compare(
            select_keys_and_vectors(queries),
            corpus,
            metric,
            count_matches,
            schema,
            reach=radius,
        )
        return tile_counts.rows.groupBy(VECTOR_KEY).agg(F.sum("count").alias("count"))

    return _materialize_if_large(queries, corpus, search)


def most_similar(
    df: DataFrame,
    vector: Sequence[float],
    k: int = 10,
    id_column: str = "transaction_id",
) -> DataFrame:
    """Return the ``k`` ids with the highest cosine ``similarity`` to ``vector``, using a single scan."""
    similarity = similarity_of(distance_to(EMBEDDING, vector, "cosine")).alias(
        "similarity"
    )
    return top_k_by_similarity(
        filter_valid_vectors(df, len(vector)).select(id_column, similarity).distinct(),
        k,
        id_column,
    )


def top_k_by_similarity(scored: DataFrame, k: int, id_column: str) -> DataFrame:
    """Return the top ``k`` rows by ``similarity`` with ``neighbor_rank`` prepended, breaking ties by ascending id."""
    top_k = scored.orderBy(desc("similarity"), id_column).limit(k).toArrow()
    ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
    return scored.sparkSession.createDataFrame(
        top_k.add_column(0, "neighbor_rank", [ranks])
    )


def similarity_of(cosine_distance: Column) -> Column:
    """Convert cosine distance to similarity, also rounded to 9 places. ``rint`` is much faster than ``round``."""
    return rint((1 - cosine_distance) * 10**DECIMAL_PLACES) / 10**DECIMAL_PLACES


def select_keys_and_vectors(queries: Queries) -> Queries:
    """Project the query vectors to key and embedding, so no other columns are sent to the tiles."""
    return replace(queries, vectors=queries.vectors.select(VECTOR_KEY, EMBEDDING))


def _find_nearest(
    queries: Queries,
    corpus: Points,
    k: int,
    metric: str,
    probes: Column | int | None = None,
    reach: Column | float = INFINITY,
) -> DataFrame:
    """Find hits per row of ``queries.vectors``, keyed by its non-embedding columns. ``BEFORE``, if present, bounds hit ids."""
    validate_metric(metric)
    key_schema = queries.vectors.drop(EMBEDDING).schema
    schema = _build_hits_schema(key_schema, corpus)
    search = partial(nearest_in_tile, k=k, metric=metric, codebook=corpus.codebook)
    pruning_k = None if BEFORE in key_schema.names else k
    tile_hits = compare(
        queries,
        corpus,
        metric,
        search,
        schema,
        pruning_k,
        reach,
        probes,
        partial(nearest_of_both, k=k),
    )

    merged = tile_hits.rows
    num_lists = tile_hits.tiles_per_query
    if probes is not None or not corpus.distinct:
        # A query may not be assigned to any tile, so add an empty hit list to keep it in the output.
        merged = merged.union(queries.vectors.select(*key_schema.names, array()))
        num_lists = num_lists + 1

    # Merge each query's per-tile hit lists using tree aggregation with bounded fan-in.
    top_k = F.slice(sort_array(flatten(collect_list(HITS))), 1, k).alias(HITS)
    while num_lists > 1:
        num_lists = math.ceil(num_lists / _LISTS_PER_MERGE)
        salt = [pmod(xxhash64(get(HITS, 0)), lit(num_lists))] if num_lists > 1 else []
        merged = (
            merged.groupBy(*key_schema.names, *salt).agg(top_k).select(*schema.names)
        )
    return merged


def _build_hits_schema(key_schema: StructType, corpus: Points) -> StructType:
    hit_type = (
        StructType()
        .add("rounded", "double")
        .add("id", corpus.id_type)
        .add("distance", "double")
    )
    return StructType(list(key_schema)).add(HITS, ArrayType(hit_type))
