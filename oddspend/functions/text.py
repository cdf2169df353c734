"""Tokenization and cleaning of card statement text."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    replace,
    translate,
)

# English contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Fragments of English stop words split on apostrophes that are missing from Spark's list.
_STOP_WORD_FRAGMENTS = ("ain", "ma", "mightn", "needn", "o", "y")


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's English stop words, split on apostrophes to match the tokenizer, plus missing fragments."""
    defaults = StopWordsRemover.loadDefaultStopWords("english")
    return tuple(
        sorted(
            {token for word in defaults for token in word.split("'")}.union(
                _STOP_WORD_FRAGMENTS
            )
        )
    )


def words(text: Column | str, keep_digits: bool = False) -> Column:
    """Lowercase and tokenize text into sequences of a-z (and optionally digits), splitting contractions."""
    char_class = "a-z0-9" if keep_digits else "a-z"
    # Check the initial letter first so that most words skip the comparison with every contraction.
    initials = "".join(word[0] for word in CONTRACTIONS)
    contraction_prefix = (
        rf"(?=[{initials}])(?=(?:{'|'.join(CONTRACTIONS)})(?![{char_class}]))..."
    )
    lowercased = _lower_to_ascii(coalesce(text, lit("")))
    return regexp_extract_all(
        lowercased, lit(f"{contraction_prefix}|[{char_class}]+"), 0
    )


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Filter out stop words, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def clean_text(
    text: Column | str, stop_words: Collection[str] = (), keep_digits: bool = False
) -> Column:
    """Return lowercase tokens joined by single spaces, with stop words removed. Null becomes an empty string."""
    return array_join(remove_stop_words(words(text, keep_digits), stop_words), " ")


def _lower_to_ascii(text: Column) -> Column:
    """Lowercase only the letters that Unicode maps to a-z, as ``lower`` takes seconds to load its case tables.

    The non-ASCII cases are the Kelvin sign and the dotted capital I, whose leftover combining dot ends the token.
    """
    undotted = replace(
        text, lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), lit("i ")
    )
    return translate(
        undotted, ascii_uppercase + "\N{KELVIN SIGN}", ascii_lowercase + "k"
    )
