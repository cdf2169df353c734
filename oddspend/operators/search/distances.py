"""Distances between the two sides of a tile, and between two vector columns.

Supported metrics are ``cosine`` (1 minus the cosine similarity, 1 if either vector is zero, rounded to 9 decimal
places), ``l2`` and ``squared_l2``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from oddspend.functions.matrices import (
    UNPACK_BATCH_SIZE,
    chunks,
    safe_row_norms,
    is_packed_sparse,
    sparse_elements,
    squared_norms,
    to_native_matrix,
    normalize_rows,
)
from oddspend.functions.vectors import EMBEDDING

METRICS = ("cosine", "l2", "squared_l2")
DECIMAL_PLACES = 9
SHARED_ELEMENT = "shared_element"

_QUERY_BATCH_SIZE = 512
_PREFILTER_BATCH_SIZE = 2**21
_PAIR_BATCH_SIZE = 2**17
_EXACT_DISTANCE_BATCH_SIZE = 128
# Gathering one pair's vectors costs about as much as computing this many cells of a matrix product.
_GATHER_COST = 40
# Added to a cosine prefilter score to exclude the pair by pushing it above every valid score.
_PENALTY = 4.0
# Up to this cosine distance, this fraction of the dimensions is enough to prune most non-neighbours.
_SMALL_RADIUS = 0.06
_TRUNCATED_FRACTION = 0.2


class DenseCorpus:
    """The corpus side of a tile, preprocessed once and reused across queries.

    Rows with a ``shared_element`` column form the block for that dimension. A pair that shares an earlier
    non-zero dimension belongs to that dimension's block and is excluded here.
    """

    def __init__(self, rows: pa.Table, metric: str):
        self._matrix = to_native_matrix(rows[EMBEDDING])
        self.squared_norms = squared_norms(self._matrix)
        self.earlier = _earlier_elements(rows)
        self._screened = self._matrix
        if metric == "cosine":
            norms = _lengths(self.squared_norms)
            shape = self._matrix.shape
            self._screened = np.divide(
                self._matrix, norms[:, None], out=np.empty(shape, np.float32)
            )
            self._screened[:, self.earlier] = self._matrix[:, self.earlier] != 0

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return self._matrix[rows]

    def products(self, queries: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Compute dot products with the first ``out.shape[1]`` corpus vectors, which are normalized for cosine."""
        return np.matmul(
            queries,
            self._screened[: out.shape[1]].astype(queries.dtype, copy=False).T,
            out=out,
        )

    def in_cosine_reach(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of queries that may have a neighbour in their radius. Only small radii are worth testing."""
        may_match = (radii > _SMALL_RADIUS) | bool(self.earlier.stop)
        to_check = np.flatnonzero(~may_match)
        error = 2 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
        for rows in (
            to_check[batch] for batch in chunks(len(to_check), _QUERY_BATCH_SIZE)
        ):
            upper_bounds = (
                _abridged(normalize_rows(queries[rows])) @ self._abridged.T
            ).max(axis=1)
            may_match[rows] = upper_bounds >= 1 - radii[rows] - error
        return may_match

    @cached_property
    def _abridged(self) -> np.ndarray:
        return _abridged(self._screened)


class SparseCorpus(DenseCorpus):
    """A corpus of sparse vectors for the cosine metric. Vectors are densified only for the prefilter, as float32."""

    def __init__(self, rows: pa.Table):
        packed = rows[EMBEDDING].combine_chunks()
        row_ids, elements = sparse_elements(packed)
        self._places = elements["index"]
        self._values = elements["value"]
        self._starts = np.searchsorted(row_ids, np.arange(len(rows) + 1))
        self.squared_norms = np.bincount(row_ids, self._values**2, len(rows))
        self.earlier = _earlier_elements(rows)
        scaled = self._values / _lengths(self.squared_norms)[row_ids]
        self._screened = np.zeros(
            (len(rows), packed.field("size")[0].as_py()), np.float32
        )
        self._screened[row_ids, self._places] = np.where(
            self._places < self.earlier.stop, self._values != 0, scaled
        )

    def dots(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact dot products for the given pairs, using only the stored sparse elements."""
        dots = np.empty(len(rows))
        for batch in chunks(len(rows), UNPACK_BATCH_SIZE):
            stops = self._starts[columns[batch] + 1]
            counts = stops - self._starts[columns[batch]]
            pair_ids = np.repeat(np.arange(len(counts)), counts)
            offsets = np.arange(len(pair_ids)) + (stops - np.cumsum(counts))[pair_ids]
            terms = (
                queries[rows[batch][pair_ids], self._places[offsets]]
                * self._values[offsets]
            )
            dots[batch] = np.bincount(pair_ids, terms, len(counts))
        return dots


class QuantizedCorpus:
    """A corpus of product-quantized vectors. Only candidates that pass the prefilter are decoded."""

    earlier = slice(0)

    def __init__(self, pq_codes: pa.ChunkedArray, codebook: np.ndarray, metric: str):
        self._codes = (
            np.frombuffer(b"".join(pq_codes.to_pylist()), np.uint8)
            .reshape(len(pq_codes), -1)
            .T
        )
        self._codebook = codebook
        self.squared_norms = sum(
            squared_norms(centroids)[codes]
            for centroids, codes in zip(codebook, self._codes)
        )
        self._lengths = (
            _lengths(self.squared_norms)
            if metric == "cosine"
            else np.ones(len(pq_codes))
        )

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                centroids[codes[rows]]
                for centroids, codes in zip(self._codebook, self._codes)
            ]
        )

    def products(self, queries: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Compute dot products by summing one entry per subspace from lookup tables of query-centroid products."""
        subspaces = zip(self._codebook, np.hsplit(queries, len(self._codebook)))
        lookup_tables = [
            (centroids @ subvectors.T).astype(queries.dtype)
            for centroids, subvectors in subspaces
        ]
        for rows in chunks(out.shape[1], _EXACT_DISTANCE_BATCH_SIZE):
            out[:, rows] = sum(
                table[codes[rows]] for table, codes in zip(lookup_tables, self._codes)
            ).T
        return np.divide(out, self._lengths[: out.shape[1]].astype(out.dtype), out=out)


class TileDistances:
    """Prefilters a tile's pairs in single precision, then computes exact distances for the candidates.

    A prefilter score is the cosine distance or squared L2 distance, minus a per-query constant.
    """

    def __init__(
        self,
        left: pa.Table,
        right: pa.Table | DenseCorpus | QuantizedCorpus,
        metric: str,
    ):
        self.queries = to_native_matrix(left[EMBEDDING])
        self.metric = metric
        self.is_cosine = metric == "cosine"
        self.corpus = (
            prepare_corpus(right, metric) if isinstance(right, pa.Table) else right
        )
        corpus_terms = self.corpus.squared_norms
        self.width = len(corpus_terms)
        if self.is_cosine:
            self.query_divisors = safe_row_norms(self.queries)
            self.corpus_divisors = _lengths(corpus_terms)
            self.query_terms = np.ones(len(self.queries))
            self.precision = np.float32
        else:
            self.query_terms = squared_norms(self.queries)
            self.precision = (
                np.float32
                if max(self.query_terms.max(), corpus_terms.max()) < 1e30
                else np.float64
            )
            self.corpus_terms = corpus_terms.astype(self.precision)

    def screens(
        self, corpus_limits: np.ndarray | None = None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the queries with their prefilter scores. The score buffer is reused between iterations.

        ``corpus_limits`` restricts each query to that many leading corpus rows; later scores are infinite or omitted.
        """
        corpus_limits = (
            np.full(len(self.queries), self.width)
            if corpus_limits is None
            else corpus_limits
        )
        buffer = np.empty(
            min(len(self.queries), _QUERY_BATCH_SIZE) * self.width, self.precision
        )
        for chunk in chunks(len(self.queries), _QUERY_BATCH_SIZE):
            min_limit = corpus_limits[chunk].min()
            width = max(corpus_limits[chunk].max(), 1)
            queries = self.queries[chunk] / (
                -self.query_divisors[chunk, None]
                if self.is_cosine
                else np.float64(-0.5)
            )
            queries[:, self.corpus.earlier] = _PENALTY * (
                queries[:, self.corpus.earlier] != 0
            )
            scores = buffer[: len(queries) * width].reshape(-1, width)
            self.corpus.products(queries.astype(self.precision), scores)
            if not self.is_cosine:
                scores += self.corpus_terms[:width]
            scores[:, min_limit:][
                np.arange(min_limit, width) >= corpus_limits[chunk, None]
            ] = np.inf
            for batch in chunks(
                len(scores), max(1, _PREFILTER_BATCH_SIZE // self.width)
            ):
                yield slice(
                    chunk.start + batch.start, chunk.start + batch.stop
                ), scores[batch]

    def candidates(
        self, chunk: slice, scores: np.ndarray, bound: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query and corpus indices of pairs whose score may be within ``bound``, allowing for numerical error.

        Large candidate sets, such as those from dense clusters or ties, are batched without splitting a query.
        """
        max_score = _PENALTY / 2 if self.is_cosine else np.finfo(self.precision).max
        thresholds = np.minimum(bound + self._error(chunk, bound), max_score).astype(
            self.precision
        )
        is_candidate = scores <= thresholds[:, None]
        split_points = []
        if np.count_nonzero(is_candidate) > _PAIR_BATCH_SIZE:
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(is_candidate.sum(axis=1)) // _PAIR_BATCH_SIZE)
                )
                + 1
            )
        for start, stop in pairwise([0, *split_points, len(scores)]):
            rows, columns = np.divmod(
                np.flatnonzero(is_candidate[start:stop]), scores.shape[1]
            )
            yield rows + (chunk.start + start), columns

    def measure(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute exact distances for the given pairs, which must be sorted by query index."""
        if not self.is_cosine:
            squared = self._pair_by_pair(_squared_distances, rows, columns)
            return np.sqrt(squared) if self.metric == "l2" else squared
        is_used = np.bincount(columns, minlength=self.width) > 0
        queries = self.queries[rows[0] : rows[-1] + 1] if len(rows) else ()
        if isinstance(self.corpus, SparseCorpus):
            dots = self.corpus.dots(self.queries, rows, columns)
        elif len(rows) * _GATHER_COST > len(queries) * is_used.sum():
            products = (
                queries.astype(np.float64)
                @ self.corpus.vectors(is_used).astype(np.float64, copy=False).T
            )
            dots = products[rows - rows[0], np.cumsum(is_used)[columns] - 1]
        else:
            dots = self._pair_by_pair(_rowwise_dot_products, rows, columns)
        return _cosines_to_distances(
            dots / self.query_divisors[rows] / self.corpus_divisors[columns]
        )

    def within(
        self, radii: Sequence[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs within the largest radius, each with the index of the smallest radius that contains it.

        ``radii`` must be ascending. Exact distances are computed only for pairs within the error margin of a radius.
        """
        thresholds = np.square(radii) if self.metric == "l2" else np.asarray(radii)
        for chunk, scores in self.screens():
            bound = thresholds[-1] - self.query_terms[chunk]
            for rows, columns in self.candidates(chunk, scores, bound):
                approx_distances = (
                    scores[rows - chunk.start, columns] + self.query_terms[rows]
                )
                error = self._error(chunk, bound)[rows - chunk.start]
                radius_indices = np.searchsorted(thresholds, approx_distances + error)
                ambiguous = radius_indices != np.searchsorted(
                    thresholds, approx_distances - error
                )
                radius_indices[ambiguous] = np.searchsorted(
                    radii, self.measure(rows[ambiguous], columns[ambiguous])
                )
                in_range = radius_indices < len(radii)
                yield rows[in_range], columns[in_range], radius_indices[in_range]

    def _error(self, chunk: slice, bound: np.ndarray) -> np.ndarray:
        """Return each query's maximum floating-point and rounding error for prefilter scores up to ``bound``."""
        terms = self.query_terms[chunk]
        scale = terms if self.is_cosine else 5 * terms + 4 * np.abs(bound + terms)
        return (self.queries.shape[1] + 4) * float(
            np.finfo(self.precision).eps
        ) * scale + 2 * 10.0**-DECIMAL_PLACES

    def _pair_by_pair(
        self, function, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        values = np.empty(len(rows))
        for batch in chunks(len(rows), _EXACT_DISTANCE_BATCH_SIZE):
            values[batch] = function(
                self.queries[rows[batch]], self.corpus.vectors(columns[batch])
            )
        return values


def prepare_corpus(rows: pa.Table, metric: str) -> DenseCorpus:
    return (
        SparseCorpus(rows)
        if metric == "cosine" and is_packed_sparse(rows[EMBEDDING])
        else DenseCorpus(rows, metric)
    )


def distance_between(left: Column | str, right: Column | str, metric: str) -> Column:
    """Compute the distance between two non-null vector columns (dense, sparse or packed)."""
    validate_metric(metric)

    @arrow_udf("double")
    def distance(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(_column_distances(left_vectors, right_vectors, metric))

    return distance(left, right)


def distance_to(column: Column | str, vector: Sequence[float], metric: str) -> Column:
    """Compute the distance from a non-null vector column (dense, sparse or packed) to a fixed vector."""
    validate_metric(metric)

    @arrow_udf("double")
    def distance(vectors: pa.Array) -> pa.Array:
        matrix = to_native_matrix(vectors)
        return pa.array(
            _rowwise_distances(matrix, np.broadcast_to(vector, matrix.shape), metric)
        )

    return distance(column)


def validate_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")


def _earlier_elements(rows: pa.Table) -> slice:
    return slice(
        rows[SHARED_ELEMENT][0].as_py() if SHARED_ELEMENT in rows.column_names else 0
    )


def _column_distances(left: pa.Array, right: pa.Array, metric: str) -> np.ndarray:
    distances = np.empty(len(left))
    for rows in chunks(len(left), UNPACK_BATCH_SIZE):
        distances[rows] = _rowwise_distances(
            to_native_matrix(left[rows]), to_native_matrix(right[rows]), metric
        )
    return distances


def _rowwise_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    if metric == "cosine":
        return _cosines_to_distances(
            _rowwise_dot_products(left, right)
            / safe_row_norms(left)
            / safe_row_norms(right)
        )
    squared = _squared_distances(left, right)
    return np.sqrt(squared) if metric == "l2" else squared


def _abridged(unit_vectors: np.ndarray) -> np.ndarray:
    """Truncate each vector and append the residual norm. Dot products of the results upper-bound the cosines."""
    prefix, residual = np.hsplit(
        unit_vectors, [int(unit_vectors.shape[1] * _TRUNCATED_FRACTION)]
    )
    return np.column_stack([prefix, np.sqrt(squared_norms(residual))]).astype(
        np.float32
    )


def _lengths(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(np.where(squared > 0, squared, 1.0))


def _rowwise_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = np.empty(len(left))
    for rows in chunks(len(left), _EXACT_DISTANCE_BATCH_SIZE):
        squared[rows] = squared_norms(
            np.subtract(left[rows], right[rows], dtype=np.float64)
        )
    return squared


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.abs(np.round(1 - cosines, DECIMAL_PLACES))
