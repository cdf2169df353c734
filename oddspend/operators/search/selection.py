"""Selects the results of a tile: each query's nearest neighbours, or the pairs within a radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddspend.functions.matrices import (
    UNPACK_BATCH_SIZE,
    chunks,
    to_native_matrix,
    to_struct_array,
    to_list_array,
)
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.search.distances import (
    DECIMAL_PLACES,
    QuantizedCorpus,
    DenseCorpus,
    TileDistances,
    prepare_corpus,
)
from oddspend.operators.search.points import VECTOR_KEY
from oddspend.operators.search.tiles import BIDIRECTIONAL

HITS = "hits"
BEFORE = "_before"

_STRIPS_PER_NEIGHBOR = 16


class KnnSearcher:
    """Preprocesses corpus rows once for repeated k-nearest-neighbour searches."""

    def __init__(
        self, corpus: pa.Table, metric: str, codebook: np.ndarray | None = None
    ):
        corpus = corpus.take(pc.sort_indices(first_ids(corpus)))
        id_lists = corpus["ids"].combine_chunks()
        self.metric = metric
        self.ids = id_lists.flatten()
        self.copies = id_lists.value_lengths().to_numpy()
        self.sorted_ids = self.ids.sort()
        self.rank_lists = to_list_array(
            pc.rank(self.ids, tiebreaker="first").to_numpy() - 1, self.copies
        )
        is_quantized = codebook is not None
        self.side = (
            QuantizedCorpus(corpus[VECTOR_KEY], codebook, metric)
            if is_quantized
            else prepare_corpus(corpus, metric)
        )

    def nearest(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the queries with the embedding column replaced by their ``k`` nearest ``hits``.

        If the ``BEFORE`` column is present, each query matches only ids below that value.
        Existing hits from other corpus rows are merged in, and are used to prune more distant pairs.
        """
        if HITS not in queries.column_names:
            return self._nearest_within(queries, k, np.full(len(queries), np.inf))
        previous_hits = queries[HITS].combine_chunks()
        radii = np.full(len(queries), np.inf)
        hit_counts = previous_hits.value_lengths().fill_null(0).to_numpy()
        radii[hit_counts == k] = (
            previous_hits.flatten()
            .field("rounded")
            .to_numpy()[np.cumsum(hit_counts)[hit_counts == k] - 1]
        )
        radii = radii + 10.0**-DECIMAL_PLACES
        can_improve = np.full(len(queries), True)
        if not hit_counts.any():
            return self._nearest_within(queries.drop_columns(HITS), k, radii)
        if self.metric == "cosine" and isinstance(self.side, DenseCorpus):
            can_improve = self.side.in_cosine_reach(
                to_native_matrix(queries[EMBEDDING]), radii
            )
        previous = queries.drop_columns(EMBEDDING)
        if not can_improve.any():
            return previous
        current = self._nearest_within(
            queries.drop_columns(HITS).filter(can_improve), k, radii[can_improve]
        )
        merged = nearest_of_both(
            previous.filter(can_improve), current.cast(previous.schema), k
        ).cast(previous.schema)
        return pa.concat_tables([previous.filter(~can_improve), merged]).take(
            np.argsort(can_improve, kind="stable").argsort()
        )

    def _nearest_within(self, queries: pa.Table, k: int, radii: np.ndarray) -> pa.Table:
        """Find each query's ``k`` nearest hits. Hits beyond the query's radius may be omitted."""
        if BEFORE not in queries.column_names:
            return self._nearest_seen(
                queries, k, radii, np.full(len(queries), len(self.ids))
            )
        rank_limits = np.searchsorted(
            self.sorted_ids.to_numpy(zero_copy_only=False), queries[BEFORE].to_numpy()
        )
        # Batch queries with similar id limits, so the matrix product skips the corpus rows beyond those limits.
        order = np.argsort(rank_limits)
        return self._nearest_seen(
            queries.take(order), k, radii[order], rank_limits[order]
        ).take(np.argsort(order))

    def _nearest_seen(
        self, queries: pa.Table, k: int, radii: np.ndarray, rank_limits: np.ndarray
    ) -> pa.Table:
        """Find the hits for each query ``i`` among the ``rank_limits[i]`` smallest corpus ids."""
        tile = TileDistances(queries, self.side, self.metric)
        id_counts = self.copies
        results = []
        bounds = (np.square(radii) if self.metric == "l2" else radii) - tile.query_terms
        ranks = self.rank_lists.flatten().to_numpy().astype(np.int64)
        offsets = np.cumsum(id_counts) - id_counts
        for chunk, scores in tile.screens(np.searchsorted(ranks[offsets], rank_limits)):
            # A vector with at least k eligible duplicates bounds the distance to the k-th nearest neighbour.
            duplicated = np.flatnonzero(id_counts[: scores.shape[1]] >= k)
            has_k_eligible = (
                ranks[offsets[duplicated] + k - 1] < rank_limits[chunk, None]
            )
            duplicate_bound = np.where(
                has_k_eligible, scores.take(duplicated, axis=1), np.inf
            ).min(axis=1, initial=np.inf)
            bound = np.fmin(
                bounds[chunk],
                np.minimum(duplicate_bound, _kth_smallest_upper_bound(scores, k)),
            )
            for rows, columns in tile.candidates(chunk, scores, bound):
                distances = tile.measure(rows, columns)
                # Each query's candidates are in id order, so the stable sort breaks distance ties by id.
                top_vectors = _top_k_indices(rows, k, distances.round(DECIMAL_PLACES))
                # Expand each top vector into its duplicates, then select the top k again by distance and id.
                pairs = np.repeat(top_vectors, id_counts[columns[top_vectors]])
                id_ranks = (
                    self.rank_lists.take(columns[top_vectors]).flatten().to_numpy()
                )
                is_eligible = id_ranks < rank_limits[rows[pairs]]
                pairs = pairs[is_eligible]
                id_ranks = id_ranks[is_eligible]
                top_k = _top_k_indices(
                    rows[pairs], k, distances[pairs].round(DECIMAL_PLACES), id_ranks
                )
                results.append(
                    (rows[pairs[top_k]], id_ranks[top_k], distances[pairs[top_k]])
                )

        rows, id_ranks, distances = map(np.concatenate, zip(*results))
        hits = to_struct_array(
            rounded=distances.round(DECIMAL_PLACES),
            id=self.sorted_ids.take(id_ranks),
            distance=distances,
        )
        hits_per_query = np.bincount(rows, minlength=len(queries))
        return queries.drop_columns(EMBEDDING).append_column(
            HITS, to_list_array(hits, hits_per_query)
        )


def nearest_in_tile(
    queries: pa.Table,
    corpus: pa.Table,
    k: int,
    metric: str,
    codebook: np.ndarray | None = None,
) -> Iterator[pa.Table]:
    """Yield the queries with their hits. Unpacking in batches greatly reduces memory use for sparse queries."""
    searcher = KnnSearcher(corpus, metric, codebook)
    yield pa.concat_tables(
        searcher.nearest(queries[rows], k)
        for rows in chunks(len(queries), UNPACK_BATCH_SIZE)
    )


def nearest_of_both(first: pa.Table, second: pa.Table, k: int) -> pa.Table:
    """Merge the hits for the same queries from two parts of a corpus, keeping the ``k`` nearest per query."""
    hit_lists = pa.concat_tables([first, second])[HITS].combine_chunks()
    hits = hit_lists.flatten()
    rows = pc.list_parent_indices(hit_lists).to_numpy() % len(first)
    keys = pa.record_batch(
        {"row": rows, "rounded": hits.field("rounded"), "id": hits.field("id")}
    )
    top_k = _take_first_k_per_row(
        pc.sort_indices(
            keys, [(name, "ascending") for name in keys.schema.names]
        ).to_numpy(),
        rows,
        k,
    )
    merged_hits = to_list_array(
        hits.take(top_k), np.bincount(rows[top_k], minlength=len(first))
    )
    return first.drop_columns(HITS).append_column(HITS, merged_hits)


def counts_in_tile(
    queries: pa.Table, corpus: pa.Table, radius: float, metric: str
) -> Iterator[pa.Table]:
    """Yield the queries with their ``count`` of points within ``radius``, omitting queries that have none."""
    counts = np.zeros(len(queries), np.int64)
    weights = corpus["weight"].to_numpy()
    prepared_corpus = prepare_corpus(corpus, metric)
    for chunk in chunks(len(queries), UNPACK_BATCH_SIZE):
        for rows, columns, _ in TileDistances(
            queries[chunk], prepared_corpus, metric
        ).within([radius]):
            np.add.at(counts[chunk], rows, weights[columns])
    yield queries.drop_columns(EMBEDDING).append_column("count", [counts]).filter(
        counts > 0
    )


def pairs_in_tile(
    left: pa.Table, right: pa.Table, radius: float, metric: str
) -> Iterator[pa.Table]:
    """Yield left vectors with their ``partners`` within ``radius``, deduplicating symmetric pairs."""
    tile = TileDistances(left, right, metric)
    is_bidirectional = left[BIDIRECTIONAL].to_numpy()
    left_ids = first_ids(left)
    right_ids = first_ids(right)
    right_weights = right["weight"].to_numpy()
    ranks = pc.rank(
        pa.concat_arrays([left_ids, right_ids]), tiebreaker="dense"
    ).to_numpy()
    for rows, columns, _ in tile.within([radius]):
        keep_mask = is_bidirectional[rows] | (ranks[rows] <= ranks[len(left) + columns])
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        matches = to_struct_array(
            other_id=right_ids.take(columns),
            other_count=right_weights[columns],
            distance=tile.measure(rows, columns),
        )
        left_rows, match_counts = np.unique(rows, return_counts=True)
        match_lists = to_list_array(matches, match_counts)
        yield pa.table(
            {
                "id": left_ids.take(left_rows),
                "count": left["weight"].take(left_rows),
                "partners": match_lists,
            }
        )


def first_ids(side: pa.Table) -> pa.Array:
    return pc.list_element(side["ids"], 0).combine_chunks()


def _kth_smallest_upper_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's ``k``-th smallest value, at far lower cost than exact selection.

    The columns are split into buckets, and the bound is the ``k``-th smallest bucket minimum.
    """
    num_rows, num_columns = scores.shape
    if num_columns < k:
        return np.full(num_rows, np.inf)
    num_buckets = min(num_columns, _STRIPS_PER_NEIGHBOR * k)
    minima = (
        scores[:, : num_columns - num_columns % num_buckets]
        .reshape(num_rows, -1, num_buckets)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def _top_k_indices(rows: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of each row's first ``k`` pairs, ordered by row and then by ``sort_keys``."""
    return _take_first_k_per_row(np.lexsort((*reversed(sort_keys), rows)), rows, k)


def _take_first_k_per_row(order: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices per row from ``order``, which must already be sorted by row."""
    counts = np.bincount(rows)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
