"""Quality filtering by weak supervision.

Each labeling rule votes good, votes bad, or abstains. Rule accuracies are estimated without labels, by
expectation-maximisation over the votes on the whole corpus (Dawid and Skene 1979; Ratner et al. 2016). Each document
is then scored by its posterior probability of being good, so a single negative vote does not automatically reject it.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, struct, when

from oddspend.llm.corpus import document_key, keyed_texts, settle, unpack_documents
from oddspend.llm.text_statistics import text_counts, text_ratios
from oddspend.operators.relational import collect_bounded

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Prior on each rule's accuracy, expressed as a pseudo-count of votes and their accuracy.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.8
_MAX_PATTERNS = 3**11
_MAX_STEPS = 2000
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over text ratios. Votes -1 if ``bad`` is true, else 1 if ``good`` is true, else 0."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


DEFAULT_RULES = (
    LabelingRule("symbols", bad="symbols_per_word > 0.1"),
    LabelingRule("exclamations", bad="exclamations_per_word > 0.1"),
    LabelingRule("capitals", bad="capital_share > 0.4"),
    LabelingRule("word_length", bad="mean_word_length not between 3 and 10"),
    LabelingRule("duplicate_lines", bad="duplicate_line_share > 0.3"),
    LabelingRule("repeated_phrases", bad="repeat_word_share > 0.3"),
    LabelingRule(
        "vocabulary",
        bad="distinct_word_share < 0.1",
        good="distinct_word_share between 0.25 and 0.9",
    ),
    LabelingRule("letters", bad="letter_share < 0.88", good="letter_share > 0.92"),
    LabelingRule(
        "function_words",
        bad="short_word_share - symbols_per_word < 0.05",
        good="short_word_share - symbols_per_word between 0.2 and 0.7",
    ),
    LabelingRule(
        "sentences",
        bad="sentence_line_share < 0.2",
        good="sentence_line_share > 0.6 and symbols_per_word < 0.05",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(_MAX_STEPS):
            previous = model
            model = model._improved(pattern_counts)
            delta = math.dist(
                [model.good_share, *model.accuracies],
                [previous.good_share, *previous.accuracies],
            )
            if delta < _TOLERANCE:
                return model
        warnings.warn(
            f"The rules' accuracies had not settled after {_MAX_STEPS} steps",
            stacklevel=2,
        )
        return model

    def probability(self, votes: Column) -> Column:
        return 1 / (1 + exp(-self._log_odds(votes)))

    def _log_odds(self, votes: Column | Sequence[int]) -> Column | float:
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        posteriors = {
            votes: 1 / (1 + math.exp(-self._log_odds(votes)))
            for votes in pattern_counts
        }

        def estimate_accuracy(rule_idx: int) -> float:
            covered = {
                votes: n for votes, n in pattern_counts.items() if votes[rule_idx]
            }
            expected_correct = math.fsum(
                n * abs(posteriors[votes] - (votes[rule_idx] < 0))
                for votes, n in covered.items()
            )
            # Clamp at 0.5 so that a rule can become uninformative but its votes are never inverted.
            return max(
                0.5,
                (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY)
                / (sum(covered.values()) + _PRIOR_VOTES),
            )

        expected_good = math.fsum(
            n * posteriors[votes] for votes, n in pattern_counts.items()
        )
        accuracies = tuple(estimate_accuracy(i) for i in range(len(self.accuracies)))
        return LabelModel(
            (expected_good + 1) / (sum(pattern_counts.values()) + 2), accuracies
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``votes``, ``quality``, ``base_failed`` and ``kept`` for each input row.

    A document fails the base check, and is never kept, if it has fewer than 50 words (including null or empty text) or
    over half of its words are in repeated n-grams. Otherwise it is kept if ``quality``, its posterior probability of
    being good, is at least ``threshold``. Duplicate rows each contribute to the fit and get identical results.
    """
    return _with_quality_scores(docs, rules, threshold).select(
        "key.doc_id", "counts.*", "votes", "quality", "base_failed", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their columns unchanged."""
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("document"))
    return unpack_documents(
        keyed_docs.join(
            _with_quality_scores(docs, rules, threshold).filter("kept"),
            "key",
            "left_semi",
        )
    )


def _with_quality_scores(
    docs: DataFrame, rules: Sequence[LabelingRule], threshold: float
) -> DataFrame:
    if not rules:
        raise ValueError("At least one rule is needed")
    with_counts = settle(
        keyed_texts(docs).select("key", text_counts(col("text")).alias("counts"))
    )
    counts = col("counts")
    with_votes = with_counts.withColumns(text_ratios(counts)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    # The collect is bounded: r rules produce at most 3 ** r vote patterns, regardless of corpus size.
    pattern_counts = collect_bounded(
        with_votes.groupBy("votes").count(), _MAX_PATTERNS, "patterns of votes"
    )
    model = LabelModel.fit({tuple(votes): n for votes, n in pattern_counts}, len(rules))

    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    scored = with_votes.withColumns(
        {
            "quality": model.probability(col("votes")),
            "base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive,
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
