from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from oddspend.llm.suffix_dedup import remove_indexed_repeats, remove_repeats
from oddspend.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    add_typos,
    prose,
    with_conflicting_columns,
)


def reference_dedup(rows, width: int) -> Counter:
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for _, data in encoded_texts
        for start in range(len(data) - width + 1)
    )
    results = Counter()
    for doc_id, data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def found(df) -> Counter:
    return Counter(
        (doc_id, n_bytes, tuple(spans), bytes(retained))
        for doc_id, n_bytes, spans, retained in df.collect()
    )


def make_texts_with_repeats() -> list[str | None]:
    rng = random.Random(5)
    digits = [
        "".join(rng.choices("0123456789", k=length)) for length in (199, 200, 201, 300)
    ]
    passage, original = prose(1, 70), prose(2, 400)
    excerpts = [passage[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(60)]
    return [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{run}{delimiter}" for run in digits[:3] for delimiter in "<>"),
        digits[3][:150],
        digits[3][150:],
        digits[3],
        *(
            f"{prose(seed, 8)} {excerpt} {prose(100 + seed, 8)}"
            for seed, excerpt in enumerate(excerpts, 10)
        ),
        *(add_typos(original, edits, rng) for edits in (0, 0, 1, 4, 12, 30)),
        f"{prose(3, 60)} between {prose(3, 60)}",
        "a" * 200,
        "b" * 201,
        f"{prose(4, 30)}{'ébc ' * 300}{prose(5, 30)}",
        f"{'ébc ' * 41}{prose(5, 30)}",
        "".join(rng.choice(["ha ", "ho "]) * rng.randrange(20, 90) for _ in range(30)),
    ]


@pytest.mark.parametrize(
    "session, width, batches",
    [("spark", 200, 3), ("divided_spark", 200, 2), ("spark", 40, 1)],
)
def test_substring_dedup_matches_brute_force(request, session, width, batches):
    rows = [
        *enumerate(make_texts_with_repeats()),
        (900, prose(900)),
        (900, prose(900)),
        (900, prose(901)),
        (None, prose(2)),
    ]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    assert found(remove_repeats(docs, width, batches)) == reference_dedup(rows, width)


def test_index_merges_equal_size_levels_and_finds_duplicates_across_batches(spark):
    long_text = prose(1, 50_000)
    rows = list(
        enumerate([long_text, prose(2), prose(3), prose(2)[100:], long_text[-300:]])
    )
    index, level_sizes = SuffixIndex(), []
    for row in rows:
        index.add(documents(spark, [row]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert found(
        remove_indexed_repeats(documents(spark, rows), index)
    ) == reference_dedup(rows, 200)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, []), batches=2).collect() == []
