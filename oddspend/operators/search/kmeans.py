"""Weighted k-means over distinct vectors, used to train inverted file (IVF) cells and product quantisation codebooks.

Centroids are initialized per region from a sample, then refined by Lloyd iterations over the full table. They
depend on the seed and the data, not on partitioning. All subspaces (``pieces``) are trained together.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, floor, least, lit

from oddspend import limits
from oddspend.functions.draws import uniform
from oddspend.functions.matrices import (
    chunks,
    from_matrix,
    squared_norms,
    to_struct_array,
    to_matrix,
    normalize_rows,
    weighted_sums,
)
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.ordering import with_row_number
from oddspend.operators.search.points import VECTOR_KEY, Points
from oddspend.sources.scratch import materialize, materialize_with_count, wide_rows

_SAMPLES_PER_CENTRE = 32
_MIN_SAMPLES = 256
_CENTRES_PER_TASK = 256
_SEEDING_STEPS = 32
_MAX_PASSES = 20
_CONVERGENCE_TOLERANCE = 0.01
_ROW_BATCH_SIZE = 256


def train_centres(
    points: Points,
    k: int | None = None,
    seed: int = 42,
    pieces: int = 1,
    unit: bool = False,
) -> np.ndarray:
    """Train up to ``k`` centroids for each of ``pieces`` contiguous subspaces.

    The result has shape ``(pieces, num_centroids, subspace_dim)``. ``k`` defaults to about the square root of
    the distinct vector count. ``unit`` L2-normalizes the vectors first. Training stops when an iteration lowers
    the mean squared distance by less than 1%.
    """
    k = math.isqrt(points.distinct) + 1 if k is None else k
    centroids = seed_centres(points, k, seed, pieces, unit)
    for _ in range(_MAX_PASSES):
        centroids, improvement = _lloyd_pass(points.vectors, centroids, unit)
        if improvement < _CONVERGENCE_TOLERANCE:
            return centroids
    warnings.warn(
        f"The centres were still moving after {_MAX_PASSES} passes", stacklevel=2
    )
    return centroids


def seed_centres(
    points: Points, k: int, seed: int, pieces: int, unit: bool
) -> np.ndarray:
    """Fit initial centroids to a sample of the distinct vectors, at most a few hundred centroids per task."""
    if not points.distinct:
        raise ValueError("There are no usable vectors to learn centres from")
    if not 1 <= k <= limits.BROADCAST_CENTROIDS.of(points.vectors.sparkSession):
        raise ValueError(
            f"Cannot learn {k} centres; give at least 1, or raise {limits.BROADCAST_CENTROIDS.setting}"
        )
    k = min(k, points.distinct)

    def fit_group(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by(VECTOR_KEY)
        subspace, offset, num_centroids = (
            sample[name][0].as_py() for name in ("piece", "first", "wanted")
        )
        matrix = _pieces(sample[EMBEDDING], pieces, unit)[subspace]
        rng = np.random.default_rng([seed, subspace, offset])
        centroids = fit_centres(matrix, sample["weight"].to_numpy(), num_centroids, rng)
        return pa.table(
            {
                "number": subspace * k + offset + np.arange(num_centroids),
                "centre": from_matrix(centroids),
            }
        )

    by_subspace = _grouped_sample(points, k, seed, unit).withColumn(
        "piece", explode(lit(list(range(pieces))))
    )
    by_task = by_subspace.withColumn(
        "task", (col("first") / _CENTRES_PER_TASK * pieces + col("piece")).cast("int")
    )
    grouped = by_task.repartitionById(
        pieces * math.ceil(k / _CENTRES_PER_TASK), "task"
    ).groupBy("task")
    centroids = (
        grouped.applyInArrow(fit_group, "number long, centre array<double>")
        .toArrow()
        .sort_by("number")
    )
    return _round_centres(to_matrix(centroids["centre"]).reshape(pieces, k, -1))


def _grouped_sample(points: Points, k: int, seed: int, unit: bool) -> DataFrame:
    """Split a sample into groups, each with a starting centroid index (``first``) and a centroid count (``wanted``).

    The sample is sorted by nearest coarse centroid and then split evenly, so each group covers one or two
    regions and dense regions get more groups.
    """
    sample = sample_vectors(points, max(k * _SAMPLES_PER_CENTRE, _MIN_SAMPLES), seed)
    if k <= _CENTRES_PER_TASK:
        return sample.withColumns({"first": lit(0), "wanted": lit(k)})
    (coarse_centroids,) = seed_centres(
        points, math.ceil(4 * k / _CENTRES_PER_TASK), seed, 1, unit
    )
    assigned, sample_size = materialize_with_count(
        with_cell(sample, coarse_centroids, "cosine" if unit else "l2")
    )
    ordered = with_row_number(
        assigned,
        [],
        ["cell", "centre_distance", VECTOR_KEY],
        "place",
        at_most=sample_size,
    )
    offset = (
        floor((col("place") - 1) * k / (sample_size * _CENTRES_PER_TASK))
        * _CENTRES_PER_TASK
    )
    return ordered.withColumns(
        {"first": offset, "wanted": least(k - offset, lit(_CENTRES_PER_TASK))}
    )


def sample_vectors(points: Points, size: int, seed: int) -> DataFrame:
    """Sample approximately ``size`` distinct vectors, with their keys and weights."""
    is_sampled = uniform(seed, "centres", VECTOR_KEY) < size / points.distinct
    return points.vectors.filter(is_sampled).select(VECTOR_KEY, EMBEDDING, "weight")


def partition_into_cells(
    points: Points, num_cells: int | None = None, metric: str = "cosine", seed: int = 42
) -> Points:
    """Train centroids and assign each vector to a cell for IVF search."""
    if not points.distinct:
        return points
    with wide_rows(points.vectors.sparkSession):
        centroids = train_centres(points, num_cells, seed, unit=metric == "cosine")[0]
        return replace(
            points,
            vectors=materialize(with_cell(points.vectors, centroids, metric)),
            centres=centroids,
        )


def with_cell(df: DataFrame, centroids: np.ndarray, metric: str) -> DataFrame:
    """Add the nearest centroid's index as ``cell`` and the squared distance to it as ``centre_distance``."""
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cell int, centre_distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        cells, distances = nearest_centres(
            _pieces(vectors, 1, metric == "cosine")[0], centroids_bc.value
        )
        return to_struct_array(cell=cells, centre_distance=distances)

    return df.withColumn("_placed", assign_cell(EMBEDDING)).select(
        *df.columns, "_placed.*"
    )


def with_pq_code(
    df: DataFrame, codebook: np.ndarray, metric: str, output_column: str
) -> DataFrame:
    """Add each vector's product quantisation code: one byte per subspace, holding the nearest centroid's index."""
    codebook_bc = df.sparkSession.sparkContext.broadcast(codebook)

    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        subvectors = _pieces(vectors, len(codebook_bc.value), metric == "cosine")
        codes = np.stack(
            [nearest_centres(*pair)[0] for pair in zip(subvectors, codebook_bc.value)],
            axis=1,
        ).astype(np.uint8)
        fixed_width_codes = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
        )
        return fixed_width_codes.cast(pa.binary())

    return df.withColumn(output_column, encode(EMBEDDING))


def nearest_centres(
    matrix: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centroid and the squared distance to it."""
    half_norms = squared_norms(centroids) / 2
    cells = np.empty(len(matrix), np.int32)
    distances = np.empty(len(matrix))
    for rows in chunks(len(matrix), _ROW_BATCH_SIZE):
        scores = matrix[rows] @ centroids.T
        scores -= half_norms
        cells[rows] = scores.argmax(axis=1)
        distances[rows] = squared_norms(matrix[rows] - centroids[cells[rows]])
    return cells, distances


def _lloyd_pass(
    vectors: DataFrame, centroids: np.ndarray, unit: bool
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration and return the updated centroids and the relative reduction in squared distance."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    num_subspaces, k, subspace_dim = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_subspaces, k, subspace_dim + 2))
        for batch in batches:
            for subspace, matrix in enumerate(
                _pieces(batch[EMBEDDING], num_subspaces, unit)
            ):
                sums[subspace] += _cell_sums(
                    matrix, batch["weight"].to_numpy(), centroids_bc.value[subspace]
                )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": indices, "total": sums.ravel()[indices]})

    partial_sums = vectors.select(EMBEDDING, "weight").mapInArrow(
        compute_partial_sums, "slot long, total double"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(num_subspaces * k * (subspace_dim + 2))
    sums[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    updated, improvement = _update_centres(
        centroids.reshape(-1, subspace_dim), sums.reshape(-1, subspace_dim + 2)
    )
    return _round_centres(updated.reshape(centroids.shape)), improvement


def fit_centres(
    matrix: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``k`` centroids in memory using batched k-means++ initialization followed by Lloyd iterations."""
    norms = squared_norms(matrix)
    selected = []
    min_distances = np.full(len(matrix), np.inf)
    sampling_weights = weights.astype(np.float64)
    while len(selected) < k and sampling_weights.any():
        batch_size = min(
            1 + min(len(selected), k // _SEEDING_STEPS),
            k - len(selected),
            np.count_nonzero(sampling_weights),
        )
        indices = rng.choice(
            len(matrix),
            batch_size,
            replace=False,
            p=sampling_weights / sampling_weights.sum(),
        )
        selected.extend(indices)
        min_distances = np.minimum(
            min_distances,
            norms + (norms[indices, None] - 2 * matrix[indices] @ matrix.T).min(axis=0),
        )
        sampling_weights = (
            np.where(min_distances > 1e-12 * norms, min_distances, 0.0) * weights
        )
    centroids = matrix[np.resize(selected, k)]
    for _ in range(_MAX_PASSES):
        centroids, improvement = _update_centres(
            centroids, _cell_sums(matrix, weights, centroids)
        )
        if improvement < _CONVERGENCE_TOLERANCE:
            break
    return centroids


def _cell_sums(
    matrix: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return one row per centroid: the weighted vector sum, total weight and weighted sum of squared distances."""
    cells, distances = nearest_centres(matrix, centroids)
    sums = np.zeros((len(centroids), matrix.shape[1]))
    nonempty_cells, nonempty_sums = weighted_sums(matrix, weights, cells)
    sums[nonempty_cells] = nonempty_sums
    return np.column_stack(
        [
            sums,
            *(
                np.bincount(cells, weights * term, len(centroids))
                for term in (1, distances)
            ),
        ]
    )


def _update_centres(
    centroids: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, float]:
    weights, cost = sums[:, -2], sums[:, -1].sum()
    means = np.where(
        weights[:, None] > 0, sums[:, :-2] / np.maximum(weights, 1)[:, None], centroids
    )
    return means, float(
        weights @ squared_norms(means - centroids) / (cost + 1e-9 * weights.sum())
    )


def _pieces(
    vectors: pa.Array | pa.ChunkedArray, pieces: int, unit: bool
) -> list[np.ndarray]:
    matrix = normalize_rows(to_matrix(vectors)) if unit else to_matrix(vectors)
    return [
        np.ascontiguousarray(subvectors) for subvectors in np.hsplit(matrix, pieces)
    ]


def _round_centres(centroids: np.ndarray) -> np.ndarray:
    """Round mantissas to float32 precision, since the low-order bits depend on the order partial sums are merged in."""
    mantissas, exponents = np.frexp(centroids)
    return np.ldexp(mantissas.astype(np.float32).astype(np.float64), exponents)
