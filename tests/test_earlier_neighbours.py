from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from oddspend.functions.matrices import from_matrix
from oddspend.operators.search.selection import BEFORE, HITS, nearest_in_tile
from tests import brute_force


@pytest.mark.parametrize("metric", ["cosine", "l2"])
@pytest.mark.parametrize("k", [1, 4])
def test_query_matches_only_vector_occurrences_before_cutoff(k, metric):
    rng = np.random.default_rng(0)
    corpus, query_vectors = (
        rng.integers(-2, 3, (count, 4)).astype(float) for count in (90, 1_100)
    )
    months = [
        sorted(rng.integers(12, size=rng.integers(1, k + 1)).tolist()) for _ in corpus
    ]
    cutoffs = rng.integers(13, size=len(query_vectors))
    queries = pa.table({"embedding": from_matrix(query_vectors), BEFORE: cutoffs})
    (result,) = nearest_in_tile(
        queries, pa.table({"embedding": from_matrix(corpus), "ids": months}), k, metric
    )
    distances = brute_force.distances(query_vectors, corpus, metric).round(9)
    for hits, cutoff, row in zip(
        result[HITS].to_pylist(), cutoffs, distances, strict=True
    ):
        candidates = [
            (distance, month)
            for distance, ids in zip(row, months)
            for month in ids
            if month < cutoff
        ]
        assert [(hit["rounded"], hit["id"]) for hit in hits] == sorted(candidates)[:k]
