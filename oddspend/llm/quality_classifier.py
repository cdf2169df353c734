"""A document quality classifier based on a sparse rule ensemble over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from oddspend.llm.corpus import keyed_texts, settle, unpack_documents, text_or_empty
from oddspend.llm.rule_ensemble import RuleEnsemble, TrainingSettings
from oddspend.llm.text_statistics import text_counts, text_ratios
from oddspend.operators.relational import require_columns

MAX_EXAMPLES = 20_000


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: TrainingSettings = TrainingSettings(),
) -> RuleEnsemble:
    """Fit a text classifier to the binary column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` documents are sampled by id hash, and only their statistics are collected to the driver.
    Labels are ignored if they are null, are not 0 or 1, have no matching document, or conflict for the same id.
    Duplicate rows count once.
    """
    require_columns(labels, ["doc_id", label_col])
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("double").alias("label")
    ).filter("label in (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label in (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = settle(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    examples = keyed_texts(docs, "doc_id").join(broadcast(sampled_labels), "doc_id")
    with_counts = examples.select(
        "key", "label", text_counts(col("text")).alias("counts")
    )
    with_counts = settle(with_counts).distinct().orderBy("key").limit(max_examples)
    features = _build_features(col("counts"))
    sample = with_counts.select(
        "label", *(value.alias(name) for name, value in features.items())
    ).toArrow()
    feature_arrays = {name: np.asarray(sample[name], np.float64) for name in features}
    return RuleEnsemble.fit(
        feature_arrays, np.asarray(sample["label"], np.float64), settings
    )


def classify(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the text. Null text is scored as an empty string, whose statistics are all 0.
    """
    with_counts = docs.select(
        struct("*").alias("document"), text_counts(text_or_empty()).alias("counts")
    )
    scored = with_counts.select(
        "document", model.probability(_build_features(col("counts"))).alias("score")
    )
    return unpack_documents(
        scored, {"score": col("score"), "predicted": (col("score") >= 0.5).cast("int")}
    )


def _build_features(counts: Column) -> dict[str, Column]:
    return {
        "n_words": counts["n_words"],
        "n_lines": counts["n_lines"],
        **text_ratios(counts),
    }
