"""Expressions on vector columns.

A vector is either dense (a numeric array) or sparse (a struct of ``size``, ascending ``indices`` and ``values``).
All operators accept both. The array functions in this module operate on the result of :func:`stored_values`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    sequence,
    size,
    sqrt,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from oddspend.functions.matrices import (
    PACKED_VECTOR,
    from_matrix,
    pack,
    to_matrix,
    normalize_rows,
)
from oddspend.functions.numbers import INFINITY

EMBEDDING = "embedding"
DEFAULT_DIMENSION = 384
SPARSE_VECTOR = "struct<size: int, indices: array<int>, values: array<double>>"


def is_sparse(df: DataFrame) -> bool:
    return isinstance(df.schema[EMBEDDING].dataType, StructType)


def stored_values(df: DataFrame) -> Column:
    """Return the array of stored values for each embedding in ``df``."""
    return col(EMBEDDING)["values"] if is_sparse(df) else col(EMBEDDING)


def vector_size(df: DataFrame) -> Column:
    return col(EMBEDDING)["size"] if is_sparse(df) else array_size(EMBEDDING)


def pack_vector(vector: Column | str) -> Column:
    """Convert a dense or sparse vector to the packed format used for search. The vector must not be null."""

    @arrow_udf(PACKED_VECTOR)
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        return pack(vectors)

    return pack_vectors(vector)


def unpack_vector(vector: Column | str, unit: bool = False) -> Column:
    """Convert a packed or sparse vector to an array of doubles. The vector must not be null.

    If ``unit`` is true, L2-normalize the result. Zero vectors stay zero.
    """

    @arrow_udf("array<double>")
    def unpack_vectors(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            normalize_rows(to_matrix(vectors)) if unit else to_matrix(vectors)
        )

    return unpack_vectors(vector)


def nonzero_elements(df: DataFrame) -> Column:
    """Return the non-zero elements of each embedding in ``df`` as an array of ``(index, value)`` structs."""
    values = stored_values(df)
    indices = (
        col(EMBEDDING)["indices"]
        if is_sparse(df)
        else sequence(lit(0), size(values) - 1)
    )
    elements = arrays_zip(indices, values).cast(
        "array<struct<index: int, value: double>>"
    )
    return F.filter(elements, lambda element: element["value"] != 0)


def has_nan_or_null(values: Column) -> Column:
    """Check for NaN or null elements. ``array_contains`` returns null if there is a null element and no match."""
    return ~array_contains(values, lit(float("nan")).cast("float")).eqNullSafe(False)


def all_finite(values: Column) -> Column:
    is_bounded = (array_max(values) < INFINITY) & (array_min(values) > -INFINITY)
    return ~has_nan_or_null(values) & coalesce(is_bounded, lit(True))


def all_zero(values: Column) -> Column:
    return ~has_nan_or_null(values) & coalesce(
        (array_max(values) == 0) & (array_min(values) == 0), lit(True)
    )


def vector_validation_error(df: DataFrame, dimension: int) -> Column:
    """Return the reason an embedding in ``df`` is invalid for search, or null if it is valid."""
    return (
        when(col(EMBEDDING).isNull(), "missing")
        .when(vector_size(df) != dimension, "wrong_dimension")
        .when(~all_finite(stored_values(df)), "not_finite")
    )


def fingerprint(vector: Column | str) -> Column:
    """Hash a vector to a 16-byte key, so that joins and aggregations avoid shuffling or comparing full vectors."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0")
        for salt in ("first", "second")
    )
    return unhex(concat(*hex_hashes))


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def norm(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def unit_length(values: Column) -> Column:
    """L2-normalize the values, returning an array of doubles. Zero vectors stay zero."""
    norms = array_repeat(norm(values), array_size(values))
    return zip_with(
        values, norms, lambda x, l2_norm: when(l2_norm == 0, 0.0).otherwise(x / l2_norm)
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two dense vectors, or 0 if either is a zero vector."""
    similarity = try_divide(dot(left, right), norm(left) * norm(right))
    return when(left.isNotNull() & right.isNotNull(), coalesce(similarity, lit(0.0)))


def cosine_distance(left: Column, right: Column) -> Column:
    return 1 - cosine_similarity(left, right)
