"""Version numbers and rankings over a table of model registrations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
)

from oddspend.functions.numbers import nan_to_null
from oddspend.operators.ordering import with_row_number
from oddspend.operators.relational import join_lookup, top_n_per_group


def with_versions(registrations: DataFrame) -> DataFrame:
    """Number each model's registrations by time: ``version_no`` 1, 2, ... and ``model_version`` v1, v2, ..."""
    numbered = with_row_number(
        registrations, ["model_id"], ["created_at", "registration_no"], "version_no"
    )
    return numbered.withColumn("model_version", concat(lit("v"), "version_no"))


def with_latest_flag(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("model_id").agg(F.max("version_no").alias("_last"))
    return (
        join_lookup(versions, latest, ["model_id"])
        .withColumn("is_latest", expr("version_no = _last"))
        .drop("_last")
    )


def metric_value(name: Column) -> Column:
    """Look up ``name`` in ``metrics``, returning null if it is missing or NaN."""
    return nan_to_null(try_element_at("metrics", name))


def best_versions(
    versions: DataFrame, higher_is_better: Mapping[str, bool]
) -> DataFrame:
    """Return each model's best version per ``metric``. Missing values rank last; ties go to the earliest version."""
    metrics = [
        struct(lit(name), lit(-1 if maximize else 1))
        for name, maximize in higher_is_better.items()
    ]
    candidates = versions.select("*", inline(array(*metrics)).alias("metric", "_sign"))
    candidates = candidates.withColumn("metric_value", metric_value(col("metric")))
    order_by = [(col("metric_value") * col("_sign")).asc_nulls_last(), "version_no"]
    return top_n_per_group(candidates, ["model_id", "metric"], order_by).drop("_sign")
