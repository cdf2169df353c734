from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm.edit_distance import within_edit_distance
from oddspend.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    edit_distance,
    add_typos,
    prose,
    with_conflicting_columns,
    words_in,
)


def reference_dedup(texts, max_edits, min_chars) -> dict:
    def is_near_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (comparable and edit_distance(line, other) <= max_edits)

    seen_lines, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not words_in(line) or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines |= {line} if words_in(line) else set()
        results[doc_id] = (
            text and "\n".join(retained_lines),
            sum(map(bool, map(words_in, lines))),
            len(lines) - len(retained_lines),
        )
    return results


def make_texts_with_near_duplicate_lines() -> list[str | None]:
    rng = random.Random(3)
    originals = [
        prose(length, 20)[:length] for length in (7, 19, 20, 21, 23, 35, 36, 37, 52)
    ] + ["ab" * 15]
    lines = [
        add_typos(rng.choice(originals), rng.randrange(6), rng, "abé")
        for _ in range(330)
    ]
    lines += [
        f"A common opening of many lines {rng.randrange(10**5)}" for _ in range(30)
    ]
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 8))
def test_banded_edit_distance_matches_full_dp(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        edit_distance(first, second) <= limit
    )


@pytest.mark.parametrize(
    "session, max_edits, min_chars",
    [("spark", 2, 20), ("divided_spark", 3, 6), ("spark", 0, 1)],
)
def test_dedup_lines_matches_brute_force(request, session, max_edits, min_chars):
    texts = make_texts_with_near_duplicate_lines()
    actual_df = dedup_lines(
        corpus(request.getfixturevalue(session), texts), max_edits, min_chars
    )
    assert collect_as_dict(
        actual_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == reference_dedup(texts, max_edits, min_chars)


def test_handles_long_lines_and_duplicate_rows_and_preserves_schema(spark):
    line = prose(1, 40_000, per_line=40_000)
    two_edits, three_edits = f"#{line[:-1]}#", f"%{line[:999]}%{line[999:]}%"
    rows = [
        (None, line),
        (1, f"{two_edits}\nown"),
        (1, f"{two_edits}\nown"),
        (2, three_edits),
        (3, line),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {None: (line, "mine"), 1: ("own", "mine"), 2: (three_edits, "mine")}
    assert collect_as_dict(deduped_df, "doc_id", "text", "n_lines") == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_lines_is_unchanged(spark, texts):
    assert collect_as_dict(dedup_lines(corpus(spark, texts)), "doc_id", "text") == dict(
        enumerate(texts)
    )
