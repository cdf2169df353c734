"""Language-agnostic text counts and ratios, implemented as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from oddspend.llm.corpus import WORD_PATTERN, let, split_words

SYMBOLS = "#*$%&|<>"
SHORT_WORD_CHARS = 3
REPEAT_WINDOW = 3

# Maps each ratio to its (numerator, denominator) fields in the counts struct.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_SENTENCE_END_PATTERN = r"""[.?。]["')”]?\s*$"""
_POSITION_MASK = 2**31 - 1


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, which must be non-null. All counts are 0 if it has no words.

    ``word_chars`` counts the code points in words, and ``n_lines`` the lines containing a word. Of those lines,
    ``n_dup_lines`` duplicate an earlier line and ``n_sentence_lines`` end with a full stop or question mark.
    ``n_repeat_words`` counts the words in repeated trigrams, including the first occurrence.
    """
    # Strip lower-case letters and whitespace first. They make up most of the text, so the rest is cheap to count.
    remaining_chars = regexp_replace(
        text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        remaining_chars.alias("marks"),
    )
    return let(
        parts,
        lambda part: _build_counts_struct(part["words"], part["lines"], part["marks"]),
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute the :data:`RATIOS` from a :func:`text_counts` struct. A ratio with a zero denominator is 0."""
    return {
        name: coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _build_counts_struct(
    words: Column, lines: Column, remaining_chars: Column
) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(remaining_chars, f"[^{char_class}]+", ""))

    word_chars = length(concat_ws("", words))
    n_capitals = count_chars(r"\p{Lu}\p{Lt}")
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_short_words": size(
            F.filter(words, lambda word: length(word) <= SHORT_WORD_CHARS)
        ),
        "n_letters": word_chars - length(remaining_chars) + n_capitals,
        "n_capitals": n_capitals,
        "n_exclamations": count_chars("!"),
        "n_lines": size(lines),
        "n_sentence_lines": size(
            F.filter(
                lines, lambda line: right(line, lit(4)).rlike(_SENTENCE_END_PATTERN)
            )
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the low bits. Only those
    with colliding hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    codes = transform(
        start_words,
        lambda _, start: xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK)
        + start,
    )
    candidates = transform(
        _filter_colliding(codes, lambda code: code.bitwiseAND(~_POSITION_MASK)),
        decode_ngram,
    )
    repeats = _filter_colliding(candidates, lambda candidate: candidate["window"])
    covered_positions = transform(
        repeats,
        lambda repeat: sequence(repeat["start"], repeat["start"] + (REPEAT_WINDOW - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_colliding(array: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Keep elements that share a key with another element. ``key_fn`` must return the leading part of the sort key."""

    def filter_duplicates(sorted_array: Column) -> Column:
        def has_adjacent_duplicate(element: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_array, idx + offset)) for offset in (-1, 1)
            )
            return (key_fn(element) == prev_key) | (key_fn(element) == next_key)

        return F.filter(sorted_array, has_adjacent_duplicate)

    return let(sort_array(array), filter_duplicates)
