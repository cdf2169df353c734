from __future__ import annotations

import random
from collections import Counter

import pytest

from oddspend.llm.quality_rules import (
    LabelModel,
    LabelingRule,
    score_quality,
    drop_low_quality,
)
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    words_in,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b#", " ", " ", "\n", "é"], k=200)) for _ in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *map(junk, range(3)), "a a a", "a a a a"]
    texts += [prose(1, n_words) for n_words in (49, 50, 80_000)]
    scored_df = score_quality(with_conflicting_columns(corpus(spark, texts)))
    assert collect_as_dict(scored_df, "doc_id", *COUNT_COLUMNS) == dict(
        enumerate(map(plain_counts, texts))
    )
    assert scored_df.filter("base_failed and kept").isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6)

    def sample_votes() -> tuple[int, ...]:
        true_label = 1 if rng.random() < 0.75 else -1
        return tuple(
            true_label * (1 if rng.random() < accuracy else -1) * (rng.random() < 0.7)
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(sample_votes() for _ in range(60_000)), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.75, *accuracies), abs=0.02
    )


def test_drops_only_low_quality_documents_and_preserves_schema(spark):
    clean_rows = [(doc_id, prose(doc_id)) for doc_id in range(60)] + [
        (0, prose(0)),
        (None, prose(99)),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + [(100 + seed, junk(seed)) for seed in range(15)])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.select("doc_id", "text", "kept").collect()) == Counter(
        (*row, "mine") for row in clean_rows
    )


def test_noisy_labeling_rule_is_outvoted(spark):
    rules = [
        LabelingRule("letters", bad="letter_share < 0.88", good="letter_share > 0.92"),
        LabelingRule(
            "sentences",
            bad="sentence_line_share < 0.2",
            good="sentence_line_share > 0.6",
        ),
        LabelingRule("whim", bad="counts.word_chars % 2 = 0", good="true"),
    ]
    scored_rows = score_quality(
        corpus(spark, [*map(prose, range(80)), *map(junk, range(0, 60, 3))]), rules
    ).collect()
    assert {row.doc_id for row in scored_rows if row.kept} == set(range(80))
    assert any(row.kept and -1 in row.votes for row in scored_rows)


def test_single_class_corpus_is_fully_kept_or_fully_dropped(spark):
    assert (
        drop_low_quality(
            corpus(spark, [prose(seed, 50 + 40 * seed) for seed in range(40)])
        ).count()
        == 40
    )
    assert drop_low_quality(corpus(spark, map(junk, range(40)))).count() == 0


def test_empty_input_returns_no_rows(spark):
    assert score_quality(corpus(spark, [])).collect() == []
