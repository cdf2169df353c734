"""Builders for small test inputs. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddspend.functions.vectors import SPARSE_VECTOR
from oddspend.operators.relational import literal_table
from oddspend.operators.search.points import Points, as_points
from oddspend.sources import schemas

START = datetime(2024, 1, 1)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return literal_table(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_transactions(
    spark: SparkSession, descriptions: Sequence[str | None], id_prefix: str = "T"
) -> DataFrame:
    """Build one transaction per description, an hour apart, assigned round-robin to three customers."""
    rows = [
        (
            f"{id_prefix}{i:03d}",
            f"C{i % 3}",
            "M1",
            START + timedelta(hours=i),
            10.0 + i,
            text,
            "Dining",
            False,
        )
        for i, text in enumerate(descriptions)
    ]
    return make_df(spark, schemas.TRANSACTIONS, rows)


def make_vector_df(
    spark: SparkSession, matrix: np.ndarray, sparse: bool = False, first_id: int = 0
) -> DataFrame:
    """Build a DataFrame with one ``embedding`` per matrix row and a sequential ``id``."""
    if sparse:
        vectors = [
            (len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist())
            for row in matrix
        ]
        return make_df(
            spark, f"id long, embedding {SPARSE_VECTOR}", enumerate(vectors, first_id)
        )
    element_type = "float" if matrix.dtype == np.float32 else "double"
    return make_df(
        spark,
        f"id long, embedding array<{element_type}>",
        enumerate(matrix.tolist(), first_id),
    )


def make_points(
    spark: SparkSession, matrix: np.ndarray, sparse: bool = False
) -> Points:
    return as_points(make_vector_df(spark, matrix, sparse), "id", matrix.shape[1])


def make_skewed_vectors(count: int, dimension: int = 16, seed: int = 0) -> np.ndarray:
    """Generate dense clusters and outliers, with a third of the rows identical, a few zero and a few scaled up."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(99).standard_normal((6, dimension))
    noise_scales = rng.choice([0.1, 0.1, 0.1, 2.0], (count, 1))
    matrix = centroids[
        rng.integers(6, size=count)
    ] + noise_scales * rng.standard_normal((count, dimension))
    matrix[::3], matrix[1::41] = centroids[0], 0
    matrix[3::37] *= 64
    return (np.round(matrix * 16) / 16).astype(np.float32)


def make_word_vectors(count: int, dimension: int = 64, seed: int = 0) -> np.ndarray:
    """Generate sparse vectors with many tied distances, like those produced by feature hashing."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((count, dimension))
    for row in matrix:
        buckets = rng.integers(dimension, size=rng.integers(5))
        np.add.at(row, buckets, rng.choice([1, 1, 1, -1], len(buckets)))
    return matrix
