"""A sparse rule ensemble (Friedman and Popescu 2008), fitted on a bounded sample and applied as a Spark expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Logistic regression with a lasso (L1) penalty then selects and weights a sparse subset of them.
"""

from __future__ import annotations

import math
import operator
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Features = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MAX_STEPS = 50_000
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters: number of ``trees``, maximum ``depth``, minimum rows per leaf and lasso ``penalty``."""

    trees: int = 40
    depth: int = 3
    min_leaf: int = 5
    penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    cut: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return (
            features[self.feature] > self.cut
            if self.is_above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.cut:.4g}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: Mapping[Conjunction, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        settings: TrainingSettings = TrainingSettings(),
    ) -> RuleEnsemble:
        """Fit the ensemble. If either class is missing, it has no rules and predicts the smoothed positive rate."""
        n_positive = int(labels.sum())
        prior = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
        candidates = sorted(
            set(_generate_candidate_rules(features, labels, prior, settings)),
            key=lambda rule: (-len(rule), rule),
        )
        # Deduplicate rules that match the same examples, keeping the shortest.
        rules = list(
            {
                np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
                for rule in candidates
            }.values()
        )
        if not rules or n_positive in (0, len(labels)):
            return cls(prior, {})
        rule_matrix = np.column_stack(
            [_evaluate_rule(rule, features) for rule in rules]
        )
        intercept, weights = _fit_lasso_logistic(rule_matrix, labels, settings.penalty)
        return cls(
            intercept,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def _evaluate_rule(
    rule: Conjunction, features: Features | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, prior: float, settings: TrainingSettings
) -> Iterator[Conjunction]:
    """Yield the decision paths of gradient-boosted trees, each fitted on a random half of the features."""
    rng = np.random.default_rng(settings.seed)
    margins = np.full(len(labels), prior)
    for _ in range(settings.trees):
        sampled_features = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            splits = [
                (
                    *_find_best_split(
                        features[name][rows],
                        residuals[rows],
                        hessians[rows],
                        settings.min_leaf,
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < settings.depth else ())
            ]
            gain, threshold, name = max(splits, default=(0, None, None))
            if gain <= 0:
                margins[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                child_path = tuple(sorted([*path, condition]))
                stack.append((child_path, rows[condition.holds(features)[rows]]))
                yield child_path


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's second-order gain and its threshold, the midpoint between two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_residual = np.cumsum(residuals[order])
    cum_hessian = np.cumsum(hessians[order])
    split_indices = np.flatnonzero(np.diff(values))
    split_indices = split_indices[
        (split_indices >= min_leaf - 1) & (split_indices < len(values) - min_leaf)
    ]
    if not len(split_indices):
        return 0.0, 0.0
    left_scores = cum_residual[split_indices] ** 2 / (cum_hessian[split_indices] + 1)
    right_scores = (cum_residual[-1] - cum_residual[split_indices]) ** 2 / (
        cum_hessian[-1] - cum_hessian[split_indices] + 1
    )
    gains = left_scores + right_scores - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
    best_idx = split_indices[gains.argmax()]
    return float(gains.max()), float(values[best_idx : best_idx + 2].mean())


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient with restarts, merging duplicate examples."""
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    sample_weights = counts / counts.sum()
    labels = labels[unique_indices]
    support = rule_matrix.mean(axis=0)
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - support]
    )
    step_size = 4 / np.linalg.norm(design * np.sqrt(sample_weights)[:, None], 2) ** 2
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (_sigmoid(design @ lookahead) - labels))
            @ design
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < step_size * _TOLERANCE:
            break
        momentum_steps = (
            0
            if (lookahead - weights) @ (weights - previous) > 0
            else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * (
            weights - previous
        )
    else:
        warnings.warn(
            f"The rules' weights had not settled after {_MAX_STEPS} steps", stacklevel=3
        )
    return float(weights[0] - support @ weights[1:]), weights[1:]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
