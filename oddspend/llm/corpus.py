"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from oddspend.operators.relational import top_n_per_group, require_columns
from oddspend.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

_MAX_BITMAP_WORDS = 1 << 19
_KEYS_PER_BITMAP_WORD = 4


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build the key that identifies and orders documents: the id (nulls first), then a hash of the text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def keyed_texts(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's ``key``, its ``text`` (never null) and any additional ``columns``."""
    require_columns(docs_df, ["doc_id", "text"])
    return docs_df.select(
        document_key().alias("key"), text_or_empty().alias("text"), *columns
    )


def fetch_texts(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``keys_df``, which must be materialized and unique on ``key``, to the matching texts.

    A size-capped Bloom filter with one bit per hashed key is broadcast to drop most non-matching texts before the
    join's shuffle.
    """
    num_words = min(keys_df.count() // _KEYS_PER_BITMAP_WORD + 1, _MAX_BITMAP_WORDS)
    key_hash = xxhash64("key")
    word_idx = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_idx = pmod(key_hash, lit(64)).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap_df = keys_df.groupBy(word_idx.alias("word")).agg(bits.alias("bits"))
    candidates_df = texts_df.join(
        broadcast(bitmap_df),
        (word_idx == col("word")) & (getbit("bits", bit_idx) == 1),
        "left_semi",
    )
    return candidates_df.join(keys_df, "key").dropDuplicates(["key"])


def keyed_documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``key``, nesting their columns in a ``document`` struct to avoid name collisions."""
    require_columns(docs_df, ["doc_id", "text"])
    packed_df = docs_df.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    return top_n_per_group(
        packed_df, ["key"], [col("document").dropFields("text").cast("string")]
    )


def unpack_documents(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``document`` struct and add ``result_columns``, replacing any columns of the same name."""
    document = col("document")
    for name, value in (result_columns or {}).items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def indices_where(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices at which ``predicate(element, index)`` is true."""
    return array_compact(
        transform(array, lambda element, index: when(predicate(element, index), index))
    )


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, free its upstream shuffle files, and return a scan of it."""
    return materialize(df)
