from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from oddspend.llm.quality_classifier import classify, fit_classifier
from oddspend.llm.rule_ensemble import RuleEnsemble, TrainingSettings
from tests.building import make_df
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

TEXTS = [
    junk(seed, 60 + seed) if seed % 4 == 0 else prose(seed, 60 + seed)
    for seed in range(240)
]


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_sparse_rule_ensemble_learns_interaction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(2000) for name in "abcd"} for _ in range(2)
    )

    def get_true_labels(features) -> np.ndarray:
        return (features["a"] > 0.4) & (features["b"] < 0.7)

    noisy_labels = (get_true_labels(train_features) ^ (rng.random(2000) < 0.05)).astype(
        float
    )
    model = RuleEnsemble.fit(
        train_features, noisy_labels, TrainingSettings(penalty=0.01)
    )
    assert 0 < len(model.rules) <= 10 and "a > 0.4" in str(model).replace("0.39", "0.4")
    scores_df = spark.createDataFrame(pa.table(test_features)).select(
        model.probability({name: col(name) for name in test_features})
    )
    assert (
        np.mean(
            (scores_df.toArrow()[0].to_numpy() >= 0.5) == get_true_labels(test_features)
        )
        > 0.98
    )


def test_model_fit_on_capped_sample_classifies_held_out_texts_regardless_of_partitioning(
    spark, divided_spark
):
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    ignored_labels = [
        (None, 1),
        (999, 0),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        *train_labels[:9],
    ]
    model = fit_classifier(
        corpus(spark, TEXTS), labels(spark, train_labels), max_examples=120
    )
    docs = with_conflicting_columns(corpus(divided_spark, TEXTS))
    assert (
        fit_classifier(
            docs, labels(divided_spark, train_labels + ignored_labels), max_examples=120
        )
        == model
    )
    predictions = collect_as_dict(
        classify(docs.filter("doc_id >= 160"), model), "doc_id", "predicted"
    )
    assert predictions == {doc_id: int(doc_id % 4 > 0) for doc_id in range(160, 240)}

    edge_cases = [*EDGE_CASE_TEXTS, prose(1, 60_000)]
    scored_rows = classify(
        documents(spark, [(None, text) for text in edge_cases] * 2), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert set(Counter(scored_rows).values()) == {2}


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(doc_id, 1) for doc_id in range(18)], 0.95)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = corpus(spark, TEXTS[:20])
    scores = [
        row.score
        for row in classify(docs, fit_classifier(docs, labels(spark, known))).collect()
    ]
    assert scores == pytest.approx([score] * 20)


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert classify(docs, fit_classifier(docs, labels(spark, [(1, 1)]))).collect() == []
