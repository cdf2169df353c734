"""Tests for skew-aware operators, which spread a hot key holding a third of the rows across multiple tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, spark_partition_id

from oddspend import limits
from oddspend.operators.hot_keys import (
    SkewAwareGroups,
    salted_join_lookup,
    find_hot_values,
)
from oddspend.operators.ordering import (
    split_into_range_batches,
    with_lags,
    with_row_number,
    with_running_totals,
)
from oddspend.operators.quantiles import exact_quantiles
from oddspend.operators.relational import join_lookup, collect_bounded, top_n_per_group
from oddspend.session import clone_session
from tests.comparing import assert_same_rows, collect_as_dict

ROW_COUNT = 30_000


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a hot key has a third of the rows (half at one timestamp) and null keys a tenth."""
    settings = {
        limits.SLICE_ROWS.setting: 512,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    return (
        clone_session(spark, settings)
        .range(0, ROW_COUNT, 1, 8)
        .selectExpr(
            "id",
            "case when id % 3 = 0 then 'hot' when id % 7 > 0 then string(id % 500) end as key",
            "if(id % 2 = 0, 0, hash(id) % 1000) as time",
            "double(hash(id, 1) % 10000) as value",
        )
    )


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition. Collects all columns so Spark cannot prune any."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_lags_span_slice_boundaries(skewed):
    lagged_df = with_lags(
        skewed, ["key"], ["time", "id"], {"one": ("value", 1), "two": ("id", 2)}
    )
    expected_df = skewed.withColumns(
        {
            "one": lag("value").over(ordered_window()),
            "two": lag("id", 2).over(ordered_window()),
        }
    )
    assert_same_rows(lagged_df, expected_df)
    assert largest_task_share(lagged_df) < 0.2


def test_running_totals_span_slice_boundaries(skewed):
    value = col("value")
    totals_df = with_running_totals(
        skewed, ["key"], ["time", "id"], {"so_far": value}, {"whole": value}
    )
    expected_cols = {
        "so_far": F.sum(value).over(ordered_window()),
        "whole": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(totals_df, skewed.withColumns(expected_cols))
    assert largest_task_share(totals_df) < 0.2


def test_global_row_number_is_distributed_across_tasks(skewed):
    numbered_df = with_row_number(skewed, [], ["id"], "position")
    assert collect_as_dict(numbered_df, "id", "position") == {
        i: i + 1 for i in range(ROW_COUNT)
    }
    assert largest_task_share(numbered_df) < 0.2


def test_find_hot_values_includes_null(skewed):
    assert find_hot_values(skewed, "key") == pytest.approx(
        {"hot": 32 / 3, None: 32 * 2 / 21}, rel=0.15
    )
    assert find_hot_values(skewed, "id") == {}


def test_skew_aware_groups_match_window_functions(skewed):
    groups = SkewAwareGroups.split(skewed.union(skewed.filter("id < 999")), "key", "id")
    groups = groups.with_lags(["time", "id"], {"before": ("value", 1)}).with_aggregates(
        {"total": F.sum("value")}
    )
    features_df = groups.with_aggregates(
        {"alike": F.count("*")}, within=["time"]
    ).rows()
    expected_cols = {
        "before": lag("value").over(ordered_window()),
        "total": F.sum("value").over(Window.partitionBy("key")),
        "alike": F.count("*").over(Window.partitionBy("key", "time")),
    }
    assert_same_rows(features_df, skewed.withColumns(expected_cols))
    assert largest_task_share(features_df) < 0.2


def test_join_to_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = join_lookup(skewed, counts_df, ["key"])
    assert_same_rows(
        joined_df, skewed.join(counts_df, "key", "left").select(joined_df.columns)
    )
    assert largest_task_share(joined_df) < 0.2


def test_salted_join_distributes_hot_key_without_aqe(skewed):
    session = clone_session(skewed.sparkSession, {"spark.sql.adaptive.enabled": False})
    df = session.createDataFrame(skewed.toArrow())
    counts_df = df.groupBy("key").count()
    joined_df = salted_join_lookup(df, counts_df, "key")
    assert_same_rows(
        joined_df, df.join(counts_df, "key", "left").select(joined_df.columns)
    )
    assert (
        largest_task_share(joined_df)
        < 0.2
        < largest_task_share(join_lookup(df, counts_df, ["key"]))
    )


@pytest.mark.parametrize("count", [1, 200])
def test_top_n_per_group(skewed, count):
    expected_df = skewed.withColumn(
        "place", row_number().over(ordered_window())
    ).filter(col("place") <= count)
    assert_same_rows(
        top_n_per_group(skewed, ["key"], ["time", "id"], count, "place"), expected_df
    )


def test_quantiles_are_exact(skewed):
    probabilities = {"lowest": 0, "median": 0.5, "p99": 0.99, "highest": 1}
    df = skewed.fillna("none")
    actual = (
        exact_quantiles(df, "value", probabilities, ["key"])
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    expected = (
        df.toPandas()
        .groupby("key")["value"]
        .quantile(list(probabilities.values()))
        .unstack()
    )
    pd.testing.assert_frame_equal(
        actual, expected.set_axis(list(probabilities), axis=1)
    )


def test_range_batches_cover_all_rows_in_order(skewed):
    batches = [
        sorted(batch.toArrow()["id"].to_pylist())
        for batch in split_into_range_batches(skewed, "id", 3)
    ]
    assert sum(batches, []) == list(range(ROW_COUNT))
    assert [len(batch) for batch in batches] == pytest.approx(
        [ROW_COUNT / 3] * 3, rel=0.01
    )


def test_collect_bounded_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="at most 5 rules"):
        collect_bounded(skewed, 5, "rules")
