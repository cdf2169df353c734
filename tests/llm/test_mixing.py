from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from oddspend.llm.mixing import cyclic_curriculum, plan_mix
from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_in,
)

SOURCE_ROWS = {"B": 150, "a": 2, "a1": 30, "": 40, "é": 1, "￿": 25, "😀": 6, None: 20}


def make_source_rows() -> list[tuple]:
    sources = [source for source, count in SOURCE_ROWS.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (5 + doc_id % 7), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        rows
        + [(1000 + i, text, "B") for i, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, None, "wordless")]
    )


def reference_targets(sizes: Counter) -> dict:
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in weights.keys() - capped.keys()
        )
        over_cap = {
            source
            for source in weights.keys() - capped.keys()
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= {source: 3 * sizes[source] for source in over_cap}


def schedules(spark, *rows):
    return make_df(spark, "source string, weights array<double>", rows)


def test_source_usage_is_near_capped_target_regardless_of_partitioning(
    spark, divided_spark
):
    rows = make_source_rows()
    sizes = Counter()
    usages = []
    for _, text, source in rows:
        sizes[source] += len(words_in(text))
    for session in (spark, divided_spark):
        docs = documents(session, rows, "source")
        usages.append(
            plan_mix(docs, cyclic_curriculum(docs)).usage().orderBy("doc_id").collect()
        )
    assert usages[0] == usages[1] and len(usages[0]) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in usages[0] if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_positions_follow_each_schedule(spark):
    knots = {"fading": [2.0, 0.0], "late": [0.0, 0.0, 4.0], "steady": [1.0]}
    rows = [
        (doc_id, "one two", [*knots, "unlisted"][doc_id % 4]) for doc_id in range(800)
    ]
    usage = (
        plan_mix(
            documents(spark, rows, "source"),
            schedules(spark, *knots.items()),
            share=0.75,
        )
        .usage()
        .collect()
    )
    expected_cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
        "steady": lambda t: t,
    }
    for source, cdf in expected_cdfs.items():
        positions = np.sort(
            [
                position
                for row in usage
                if row.source == source
                for position in row.positions
            ]
        )
        assert cdf(positions) == pytest.approx((np.arange(200) + 0.5) / 200)
    assert not any(row.taken for row in usage if row.source == "unlisted")


def test_training_rows_are_sorted_and_upsample_small_sources(spark):
    rows = [*make_source_rows(), *make_source_rows()[:5], (2000, "w " * 100_000, "B")]
    docs = with_conflicting_columns(documents(spark, rows, "source"))
    mix = plan_mix(docs, cyclic_curriculum(docs))
    mixed_rows = mix.training_rows().collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    repeat_counts = Counter(row.doc_id for row in mixed_rows)
    assert repeat_counts == Counter(
        {row.doc_id: len(row.positions) for row in mix.usage().collect()}
    )
    assert max(repeat_counts.values()) == 3
    assert mix.training_rows(with_positions=False).dtypes == docs.dtypes


@pytest.mark.parametrize(
    "faulty", [[("a", [1.0, -1.0])], [("a", [1.0]), ("a", [2.0])], [("a", [])]]
)
def test_rejects_invalid_schedules(spark, faulty):
    with pytest.raises(Exception, match="one schedule"):
        plan_mix(
            documents(spark, [(1, "word", "a")], "source"), schedules(spark, *faulty)
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source")
    mix = plan_mix(docs, cyclic_curriculum(docs))
    assert mix.usage().collect() == mix.training_rows().collect() == []
