"""Single-machine reference implementations of the searches and detectors, written for clarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np


def distances(queries: np.ndarray, corpus: np.ndarray, metric: str) -> np.ndarray:
    queries, corpus = queries.astype(float), corpus.astype(float)
    if metric == "cosine":
        norm_products = np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(corpus, axis=1)
        )
        return np.round(
            1 - queries @ corpus.T / np.where(norm_products > 0, norm_products, 1), 9
        )
    squared = np.array([((corpus - query) ** 2).sum(axis=1) for query in queries])
    return np.sqrt(squared) if metric == "l2" else squared


def neighbors(
    queries: np.ndarray, corpus: np.ndarray, k: int, metric: str
) -> list[list[int]]:
    return np.argsort(
        distances(queries, corpus, metric).round(9), axis=1, kind="stable"
    )[:, :k].tolist()


def dbscan(matrix: np.ndarray, radius: float, min_size: int) -> list[int]:
    is_neighbor = distances(matrix, matrix, "cosine") <= radius
    is_core = is_neighbor.sum(axis=1) >= min_size
    labels = np.full(len(matrix), -1)
    for seed in np.flatnonzero(is_core):
        stack, cluster_id = [seed], labels.max() + 1
        while stack:
            point = stack.pop()
            if labels[point] == -1:
                labels[point] = cluster_id
                stack.extend(np.flatnonzero(is_neighbor[point] & is_core[point]))
    return labels.tolist()


def isolation_scores(
    training: np.ndarray, queries: np.ndarray, num_trees: int = 600
) -> np.ndarray:
    rng = np.random.default_rng(1)
    sample_size = min(256, len(training))
    path_length_sums = np.zeros(len(queries))

    def average_path_length(num_rows: int) -> float:
        return 2 * sum(1 / n for n in range(2, num_rows + 1))

    def traverse(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            traverse(
                sample[op(sample[:, feature], split)],
                indices[op(queries[indices, feature], split)],
                depth + 1,
            )

    for _ in range(num_trees):
        traverse(
            training[rng.choice(len(training), sample_size, replace=False)].astype(
                float
            ),
            np.arange(len(queries)),
            0,
        )
    return 2 ** (-path_length_sums / num_trees / average_path_length(sample_size))


def one_class_scores(
    matrix: np.ndarray,
    nu: float,
    kernel_type: str = "rbf",
    queries: np.ndarray | None = None,
    num_steps: int = 4_000,
) -> np.ndarray:
    """Return negated one-class SVM decision values, up to a constant, using Frank-Wolfe on the full kernel matrix."""

    def compute_kernel(rows: np.ndarray) -> np.ndarray:
        if kernel_type == "rbf":
            return np.exp(-distances(rows, matrix, "squared_l2") / matrix.shape[1])
        return (
            rows @ matrix.T
            if kernel_type == "linear"
            else (rows @ matrix.T / matrix.shape[1]) ** 3
        )

    kernel = compute_kernel(matrix)
    weights = np.full(len(matrix), 1 / len(matrix))
    weights_by_rank = np.diff(
        np.minimum(np.arange(len(matrix) + 1) / (nu * len(matrix)), 1)
    )
    for step in range(num_steps):
        vertex = weights_by_rank[np.argsort(np.argsort(kernel @ weights))]
        weights += (vertex - weights) * 2 / (step + 2)
    return -(kernel if queries is None else compute_kernel(queries)) @ weights


def rate_limit_decisions(times: list[float], limit: int, window: float) -> list[bool]:
    decisions = []
    for time in times:
        decisions.append(
            sum(
                allowed and prior >= time - window
                for prior, allowed in zip(times, decisions)
            )
            < limit
        )
    return decisions


def rank_correlation(left, right) -> float:
    def compute_ranks(values) -> np.ndarray:
        sorted_values = np.sort(values)
        return np.searchsorted(sorted_values, values, "left") + np.searchsorted(
            sorted_values, values, "right"
        )

    return np.corrcoef(compute_ranks(left), compute_ranks(right))[0, 1]


def adjusted_rand_index(left, right) -> float:
    def count_pairs(labels) -> int:
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    expected = count_pairs(left) * count_pairs(right) / math.comb(len(left), 2)
    return (count_pairs(zip(left, right)) - expected) / (
        (count_pairs(left) + count_pairs(right)) / 2 - expected
    )
