"""Text embedding encoders and profiling.

An encoder is any callable that takes a DataFrame and the name of a text column and adds an ``embedding`` column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    transform,
    when,
    zeroifnull,
)

from oddspend.functions.matrices import chunks, from_matrix, sparse_vectors
from oddspend.functions.numbers import INFINITY, finite
from oddspend.functions.vectors import (
    DEFAULT_DIMENSION,
    EMBEDDING,
    SPARSE_VECTOR,
    all_zero,
    fingerprint,
    has_nan_or_null,
    is_sparse,
    unpack_vector,
)
from oddspend.operators.hot_keys import salted_join_lookup
from oddspend.operators.relational import require_columns, combine_aggregates
from oddspend.sources.scratch import materialize

Encoder = Callable[[DataFrame, str], DataFrame]
SentenceModel = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class HashingEncoder:
    """Feature-hashing encoder whose sparse unit vectors measure token overlap. Requires no model or shuffle.

    Each token adds 1 or -1 to one bucket. The first four bytes of the token's MD5 digest select the bucket and the
    next bit selects the sign. Text without tokens produces the zero vector.
    """

    dimension: int = DEFAULT_DIMENSION

    def __call__(self, df: DataFrame, text_column: str) -> DataFrame:
        dimension = self.dimension

        @arrow_udf(SPARSE_VECTOR)
        def hash_words(texts: pa.Array) -> pa.Array:
            dict_encoded = texts.fill_null("").dictionary_encode()
            return _hashed_vectors(dict_encoded.dictionary, dimension).take(
                dict_encoded.indices
            )

        return df.withColumn(EMBEDDING, hash_words(text_column))


@dataclass(frozen=True)
class ModelEncoder:
    """Encode text as dense vectors with a sentence model. Each distinct text is encoded once; null counts as empty.

    ``load_model`` runs once per task; see :mod:`oddspend.sources.sentence_models` for built-in loaders.
    """

    load_model: Callable[[], SentenceModel]
    batch_size: int = 32

    def __call__(self, df: DataFrame, text_column: str) -> DataFrame:
        load_model = self.load_model
        batch_size = self.batch_size

        @arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                # Batch texts of similar length together to reduce padding.
                length_order = np.argsort(
                    pc.utf8_length(texts).to_numpy(), kind="stable"
                )
                outputs = [
                    model(texts.take(length_order[rows]).to_pylist())
                    for rows in chunks(len(texts), batch_size)
                ]
                yield from_matrix(
                    np.vstack(outputs).astype(np.float32)[np.argsort(length_order)]
                )

        keyed_df = df.withColumn("_text", coalesce(text_column, lit("")))
        # Inference is expensive relative to its input size, so always repartition across all cores.
        texts = (
            keyed_df.select("_text")
            .distinct()
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
        return salted_join_lookup(
            keyed_df, materialize(texts.withColumn(EMBEDDING, encode("_text"))), "_text"
        ).drop("_text")


def embed_text(
    df: DataFrame,
    text_column: str = "cleaned_description",
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Encode ``text_column`` and add the result as the ``embedding`` column."""
    require_columns(df, [text_column])
    return encoder(df.drop(EMBEDDING), text_column)


def embedding_profile(df: DataFrame, dimension: int = DEFAULT_DIMENSION) -> DataFrame:
    """Return a single-row profile of the embedding column: shape, invalid values, statistics and duplicates.

    Only vectors of the given dimension are profiled. Null elements are treated as NaN.
    """
    require_columns(df, [EMBEDDING])
    if is_sparse(df):
        non_null_df = df.filter(isnotnull(EMBEDDING))
        null_df = df.filter(isnull(EMBEDDING))
        df = non_null_df.select(unpack_vector(EMBEDDING).alias(EMBEDDING)).union(
            null_df.select(lit(None))
        )
    vector = when(array_size(EMBEDDING) == dimension, col(EMBEDDING))
    nulls_as_nan = transform(
        vector, lambda x: coalesce(x, lit(float("nan")).cast("float"))
    )
    key = when(
        vector.isNotNull(),
        fingerprint(when(has_nan_or_null(vector), nulls_as_nan).otherwise(vector)),
    )
    groups = df.groupBy(key.alias("key"), all_zero(vector).alias("is_zero")).agg(
        count("*").alias("copies")
    )

    def count_rows_where(condition: str) -> Column:
        return zeroifnull(F.sum(when(expr(condition), col("copies"))))

    counts = groups.agg(
        count_rows_where("key is not null").alias("vector_count"),
        count_rows_where("key is null").alias("misshapen_count"),
        count_rows_where("is_zero").alias("zero_vectors_count"),
        count("key").alias("unique_vectors_count"),
        (count_rows_where("key is not null") - count("key")).alias(
            "duplicate_vectors_count"
        ),
    )
    element = col("element").cast("double")
    stats = df.select(explode(vector).alias("element")).agg(
        (count_if(element.isNull() | isnan(element)) > 0).alias("has_nan"),
        (count_if(F.abs(element) == INFINITY) > 0).alias("has_inf"),
        F.min(finite(element)).alias("min_value"),
        F.max(finite(element)).alias("max_value"),
        avg(finite(element)).alias("mean"),
        stddev_pop(finite(element)).alias("std"),
    )
    return combine_aggregates(counts, stats).select(
        *counts.columns[:2], *stats.columns, *counts.columns[2:]
    )


def _hashed_vectors(texts: pa.Array, dimension: int) -> pa.StructArray:
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary.to_pylist()
    digests = [
        hashlib.md5(token.encode(), usedforsecurity=False).digest()
        for token in vocabulary
    ]
    buckets = np.array(
        [int.from_bytes(digest[:4], "big") % dimension for digest in digests], np.int64
    )
    signs = np.array(
        [
            bool(token) * (1.0 if digest[4] < 128 else -1.0)
            for token, digest in zip(vocabulary, digests)
        ]
    )

    token_ids = tokens.indices.to_numpy()
    flat_indices = (
        pc.list_parent_indices(token_lists).to_numpy() * dimension + buckets[token_ids]
    )
    unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
    sums = np.bincount(inverse, signs[token_ids])
    rows, indices = np.divmod(unique_indices[sums != 0], dimension)
    sums = sums[sums != 0]
    return sparse_vectors(
        (len(texts), dimension),
        rows,
        indices,
        sums / np.sqrt(np.bincount(rows, sums**2))[rows],
    )
