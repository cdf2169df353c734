"""Microcluster pruning for cosine radius searches.

Similar texts produce near-duplicate vectors. A piece (one side of a tile) that will be compared with many others is
grouped into microclusters once. If a vector's angle to a centroid exceeds the search angle plus the microcluster's
angular radius, no member can match, so one dot product rules them all out. Pruning affects performance, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from oddspend.functions.matrices import (
    chunks,
    safe_row_norms,
    to_native_matrix,
    normalize_rows,
)
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.search.tiles import TileFunction

_MICROCLUSTER = "_bunch"
_UNCLUSTERED = -1
_MICROCLUSTER_COSINE = 0.9
_MIN_MICROCLUSTER_ROWS = 4
_ROW_BATCH_SIZE = 512


def with_bunches(piece: pa.Table) -> pa.Table:
    """Assign each row to its first near-duplicate leader and sort by microcluster, unclustered rows first."""
    vectors = _unit_vectors(piece)
    leaders = np.arange(len(piece))
    for batch in chunks(len(piece), _ROW_BATCH_SIZE):
        candidates = np.flatnonzero(leaders[: batch.stop] == np.arange(batch.stop))
        is_close = vectors[batch] @ vectors[candidates].T >= _MICROCLUSTER_COSINE
        leaders[batch] = np.where(
            is_close.any(axis=1), candidates[is_close.argmax(axis=1)], leaders[batch]
        )
    cluster_ids = np.where(
        np.bincount(leaders)[leaders] >= _MIN_MICROCLUSTER_ROWS, leaders, _UNCLUSTERED
    )
    return piece.append_column(_MICROCLUSTER, [cluster_ids]).sort_by(_MICROCLUSTER)


def among_partners(
    left: pa.Table, right: pa.Table, compare: TileFunction, radius: float
) -> Iterator[pa.Table]:
    """Apply ``compare`` to two tables. If they have microclusters, first prune the rows that cannot match."""
    if _MICROCLUSTER in left.column_names:
        left_mask, right_mask = _candidate_masks(left, right, radius)
        left = left.filter(left_mask).drop_columns(_MICROCLUSTER)
        right = right.filter(right_mask).drop_columns(_MICROCLUSTER)
    return compare(left, right) if len(left) else iter(())


def _candidate_masks(
    left: pa.Table, right: pa.Table, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per side marking the rows that may have a neighbour within ``radius`` on the other side."""
    left_vectors = _unit_vectors(left)
    right_vectors = _unit_vectors(right)
    (left_unclustered, left_clusters), (right_unclustered, right_clusters) = (
        _microcluster_layout(left),
        _microcluster_layout(right),
    )
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    min_cosine = 1 - radius - _error(left_vectors)

    def mark_candidates(rows: np.ndarray, columns: np.ndarray) -> None:
        for row_batch, column_batch in product(
            chunks(len(rows), 2 * _ROW_BATCH_SIZE),
            chunks(len(columns), 2 * _ROW_BATCH_SIZE),
        ):
            is_close = (
                left_vectors[rows[row_batch]] @ right_vectors[columns[column_batch]].T
                >= min_cosine
            )
            if is_close.any():
                left_mask[rows[row_batch]] |= is_close.any(axis=1)
                right_mask[columns[column_batch]] |= is_close.any(axis=0)

    for members, candidates in _iter_microcluster_candidates(
        right_vectors, right_clusters, left_vectors, min_cosine
    ):
        mark_candidates(candidates, members)
    for members, candidates in _iter_microcluster_candidates(
        left_vectors, left_clusters, right_vectors[:right_unclustered], min_cosine
    ):
        mark_candidates(members, candidates)
    mark_candidates(np.arange(left_unclustered), np.arange(right_unclustered))
    return left_mask, right_mask


def _iter_microcluster_candidates(
    vectors: np.ndarray, clusters: list[slice], queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each microcluster's members and of the queries that may match one at ``min_cosine``."""
    error = _error(vectors)
    for batch in (
        clusters[chunk]
        for chunk in chunks(len(clusters) if len(queries) else 0, _ROW_BATCH_SIZE)
    ):
        centroids = normalize_rows(
            np.array([vectors[rows].sum(axis=0) for rows in batch])
        ).astype(np.float32)
        cos_radii = np.array(
            [
                (vectors[rows] @ centroid).min()
                for rows, centroid in zip(batch, centroids)
            ],
            np.float64,
        )
        angles = np.arccos(np.clip(min_cosine, -1, 1)) + np.arccos(
            np.clip(cos_radii - error, -1, 1)
        )
        is_candidate = (
            centroids @ queries.T
            >= (np.cos(np.minimum(angles, np.pi)) - error).astype(np.float32)[:, None]
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            yield np.arange(batch[i].start, batch[i].stop), np.flatnonzero(
                is_candidate[i]
            )


def _microcluster_layout(piece: pa.Table) -> tuple[int, list[slice]]:
    """Return the number of unclustered rows and the row slice of each microcluster."""
    cluster_ids = piece[_MICROCLUSTER].to_numpy()
    offsets = np.flatnonzero(
        np.diff(cluster_ids, prepend=_UNCLUSTERED, append=_UNCLUSTERED)
    )
    return np.count_nonzero(cluster_ids == _UNCLUSTERED), [
        slice(*bounds) for bounds in pairwise(offsets)
    ]


def _unit_vectors(piece: pa.Table) -> np.ndarray:
    matrix = to_native_matrix(piece[EMBEDDING])
    return np.divide(
        matrix, safe_row_norms(matrix)[:, None], out=np.empty(matrix.shape, np.float32)
    )


def _error(vectors: np.ndarray) -> float:
    """Return an upper bound on the cosine error caused by float32 arithmetic and rounding."""
    return 2 * (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
