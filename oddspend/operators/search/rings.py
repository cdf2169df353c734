"""Block pruning for exact search, based on the triangle inequality.

Each corpus vector belongs to a ring around its nearest pivot. A query's distances to the pivots give a lower
bound on its distance to each ring and an upper bound on its ``k``-th neighbour's distance (Lu et al., 2012).
The number of pivots is bounded and each has only a few rings, so the ring statistics can be broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    floor,
    greatest,
    lit,
    log2,
    size,
)

from oddspend import limits
from oddspend.functions.matrices import (
    chunks,
    from_matrix,
    squared_norms,
    to_struct_array,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from oddspend.functions.numbers import INFINITY
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.search.kmeans import (
    fit_centres,
    sample_vectors,
    seed_centres,
    with_cell,
)
from oddspend.operators.search.points import Points
from oddspend.operators.search.tiles import BLOCK
from oddspend.sources.scratch import materialize

_VECTORS_PER_PIVOT = 24
_MAX_PIVOTS = 8_192
_RINGS_PER_DOUBLING = 2
_MIN_BLOCKS = 24
_REGIONS = 16
_SAMPLES_PER_PIVOT = 6
_ROWS_AT_ONCE = 192
# Bounds are widened by this fraction of the vector norm, well above any effect of floating-point error or ties.
_BOUND_SLACK = 1e-4


@dataclass(frozen=True)
class Rings:
    """A ring index holding the corpus ``vectors``, their block assignments and the size of each block.

    ``copy`` is the materialized table that backs ``vectors``.
    """

    vectors: DataFrame
    copy: DataFrame
    block_sizes: np.ndarray
    metric: str
    pivots: Broadcast
    description: Broadcast

    def blocks_in_reach(self, reach: Column) -> Column:
        """Return the blocks that may contain one of the embedding's ``k`` nearest points within distance ``reach``."""
        metric = self.metric
        pivots_bc = self.pivots
        ring_stats_bc = self.description

        @arrow_udf("array<int>")
        def find_candidate_blocks(
            vectors: pa.Array, max_distances: pa.Array
        ) -> pa.Array:
            radii = max_distances.to_numpy(zero_copy_only=False)
            radii = (
                radii
                if metric == "l2"
                else np.sqrt(radii * (2 if metric == "cosine" else 1))
            )
            candidate_mask = np.vstack(
                [
                    _visits(
                        *_pivot_distances(vectors[rows], pivots_bc.value, metric),
                        radii[rows],
                        ring_stats_bc.value,
                    )
                    for rows in chunks(len(vectors), _ROWS_AT_ONCE)
                ]
            )
            return to_list_array(
                np.nonzero(candidate_mask)[1].astype(np.int32),
                candidate_mask.sum(axis=1),
            )

        return find_candidate_blocks(EMBEDDING, reach)


def partition_into_rings(
    corpus: Points, metric: str, k: int | None = None, most_pivots: int | None = None
) -> Rings:
    """Choose pivots and partition the corpus into rings for a kNN search, or a radius search if ``k`` is omitted."""
    spark = corpus.vectors.sparkSession
    pivots_bc = spark.sparkContext.broadcast(
        _choose_pivots(corpus, metric, most_pivots or _MAX_PIVOTS)
    )

    @arrow_udf("pivot long, offset double")
    def assign_pivot(vectors: pa.Array) -> pa.Array:
        pivot_ids = np.empty(len(vectors), np.int64)
        min_distances = np.empty(len(vectors))
        for rows in chunks(len(vectors), _ROWS_AT_ONCE):
            distances, _ = _pivot_distances(vectors[rows], pivots_bc.value, metric)
            pivot_ids[rows], min_distances[rows] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return to_struct_array(pivot=pivot_ids, offset=min_distances)

    level = floor(log2(greatest("offset", lit(1e-3))) * _RINGS_PER_DOUBLING)
    with_pivots = corpus.vectors.withColumn("_home", assign_pivot(EMBEDDING)).select(
        *corpus.vectors.columns, "_home.*"
    )
    with_rings = materialize(with_pivots.withColumn("level", level))
    rows_per_block = (
        min(limits.TILE_ROWS.of(spark) * 3 // 4, corpus.distinct // _MIN_BLOCKS) + 1
    )
    rings = _compute_ring_stats(with_rings, rows_per_block, k)

    blocks = pa.table(
        {
            "pivot": rings["pivot"],
            "level": rings["level"],
            BLOCK: rings["block"].astype(np.int32),
        }
    )
    with_blocks = with_rings.join(
        broadcast(spark.createDataFrame(blocks)), ["pivot", "level"]
    )
    block_sizes = np.bincount(rings["block"], rings["vectors"])
    return Rings(
        with_blocks,
        with_rings,
        block_sizes,
        metric,
        pivots_bc,
        spark.sparkContext.broadcast(rings),
    )


def _choose_pivots(corpus: Points, metric: str, max_pivots: int) -> np.ndarray:
    """Fit pivots to a sample per region, so nearby pivots are numbered together and span few blocks."""
    num_pivots = int(
        np.clip(corpus.distinct // _VECTORS_PER_PIVOT, _REGIONS, max_pivots)
    )
    (coarse_centroids,) = seed_centres(
        corpus, _REGIONS, seed=0, pieces=1, unit=metric == "cosine"
    )

    def fit_region(sample: pa.Table) -> pa.Table:
        matrix, _ = _coordinates(sample[EMBEDDING], metric)
        num_region_pivots = math.ceil(len(sample) / _SAMPLES_PER_PIVOT)
        pivots = fit_centres(
            matrix, np.ones(len(sample)), num_region_pivots, np.random.default_rng(0)
        )
        return pa.table(
            {"cell": sample["cell"][:num_region_pivots], "pivot": from_matrix(pivots)}
        )

    sample = with_cell(
        sample_vectors(corpus, num_pivots * _SAMPLES_PER_PIVOT, seed=0),
        coarse_centroids,
        metric,
    )
    by_region = sample.repartitionById(len(coarse_centroids), "cell").groupBy("cell")
    fitted = by_region.applyInArrow(fit_region, "cell int, pivot array<double>")
    return to_matrix(fitted.toArrow().sort_by("cell")["pivot"])


def _compute_ring_stats(
    df: DataFrame, rows_per_block: int, k: int | None
) -> dict[str, np.ndarray]:
    """Compute each ring's radii and block, and whether it and its inner rings contain at least ``k`` points.

    Wide rings can rarely be pruned, so they get separate blocks to keep the others prunable, even if they
    contain most of the vectors. Blocks are numbered from narrow to wide.
    """
    summary = df.groupBy("pivot", "level").agg(
        count("*").alias("vectors"),
        F.sum(size("ids")).alias("points"),
        F.min("offset").alias("inner"),
        F.max("offset").alias("outer"),
    )
    rings = summary.toArrow().to_pandas().sort_values(["level", "pivot"])
    rings["holds_k"] = rings.groupby("pivot")["points"].cumsum() >= (k or INFINITY)
    narrow_level = rings["level"][
        rings["vectors"].cumsum() >= rings["vectors"].sum() / 5
    ].iloc[0]
    rings["width_class"] = (rings["level"] - narrow_level - 1).clip(0, 4)
    rings = rings.sort_values(["width_class", "pivot", "level"])
    row_offsets = rings.groupby("width_class")["vectors"].cumsum() - rings["vectors"]
    rings["block"] = rings.groupby(
        ["width_class", row_offsets // rows_per_block]
    ).ngroup()
    return {name: rings[name].to_numpy() for name in rings}


def _visits(
    distances: np.ndarray,
    norms: np.ndarray,
    radii: np.ndarray,
    rings: dict[str, np.ndarray],
) -> np.ndarray:
    """Return a query-by-block mask that is true where at least one of the block's rings cannot be pruned."""
    kth_distance_bounds = np.full(distances.shape[1], np.inf)
    np.minimum.at(
        kth_distance_bounds,
        rings["pivot"][rings["holds_k"]],
        rings["outer"][rings["holds_k"]],
    )
    radii = np.minimum(radii, (distances + kth_distance_bounds).min(axis=1))
    radii = radii + _BOUND_SLACK * (1 + norms + radii)
    lower_bounds = distances.take(rings["pivot"], axis=1)
    lower_bounds -= rings["outer"]
    # A point is at least as close to its own pivot as to the query's nearest pivot, which prunes wide rings.
    is_candidate = (lower_bounds <= radii[:, None]) & (
        rings["inner"] <= (radii + distances.min(axis=1))[:, None]
    )
    block_starts = np.flatnonzero(np.diff(rings["block"], prepend=-1))
    return np.logical_or.reduceat(is_candidate, block_starts, axis=1)


def _pivot_distances(
    vectors: pa.Array, pivots: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Euclidean distances to the pivots and the vector norms."""
    matrix, sq_norms = _coordinates(vectors, metric)
    sq_distances = (-2 * matrix) @ pivots.T
    sq_distances += sq_norms[:, None]
    sq_distances += squared_norms(pivots)
    return np.sqrt(
        np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances
    ), np.sqrt(sq_norms)


def _coordinates(vectors: pa.Array, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a matrix, L2-normalized for cosine, and their squared norms.

    For cosine, all norms are 1: a zero vector is treated as a unit vector orthogonal to all others.
    """
    matrix = to_matrix(vectors)
    return (
        (normalize_rows(matrix), np.ones(len(matrix)))
        if metric == "cosine"
        else (matrix, squared_norms(matrix))
    )
