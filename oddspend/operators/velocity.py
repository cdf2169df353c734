"""Sliding-window rate limiting of transactions per customer.

Only admitted transactions consume quota, so each decision depends on earlier ones and cannot be expressed as a
window function. Counts resolve nearly all rows, though: nothing is rejected unless two adjacent windows together
exceed the limit. Only those bursts are replayed, independently and in time order, after their timestamps are sorted
and packed in parallel. The replay skips rejected timestamps, so its steps are bounded by the quota, not the row count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    make_dt_interval,
    pmod,
    posexplode,
    row_number,
    sequence,
)

from oddspend.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from oddspend.operators.ordering import with_row_number
from oddspend.operators.relational import join_lookup, top_n_per_group, require_columns
from oddspend.sources.scratch import materialize, materialize_with_count

EVENT_COLUMNS = ("transaction_id", "customer_id", "txn_date")

_BURST_KEYS = ("customer_id", "_burst")
_WINDOWS_PER_SPAN = 24


@dataclass(frozen=True)
class VelocityLimit:
    max_transactions: int = 100
    window_seconds: int = 3_600

    def __post_init__(self):
        if min(self.max_transactions, self.window_seconds) < 1:
            raise ValueError("max_transactions and window_seconds must be at least 1")

    @property
    def window_micros(self) -> int:
        return self.window_seconds * MICROS_PER_SECOND


def decide_admissions(
    transactions: DataFrame, limit: VelocityLimit = VelocityLimit()
) -> DataFrame:
    """Return each transaction that has a customer and a timestamp, with an ``admitted`` flag.

    Transactions are evaluated in time and id order. One is admitted if the customer's admitted count in the
    preceding window, bounds included, is below the limit.
    """
    require_columns(transactions, EVENT_COLUMNS)
    events = transactions.select(
        *EVENT_COLUMNS, epoch_micros("txn_date").alias("_time")
    )
    events = materialize(events.dropna(subset=["customer_id", "txn_date"]))
    events = events.withColumn("_period", _floor_div(col("_time"), limit.window_micros))
    periods, period_count = materialize_with_count(
        _find_over_limit_periods(events, limit)
    )
    if not period_count:
        return events.select(*EVENT_COLUMNS, lit(True).alias("admitted"))

    numbered = with_row_number(
        periods, ["customer_id"], ["_period"], "_number", at_most=period_count
    )
    bursts = numbered.select(
        "customer_id", "_period", (col("_period") - col("_number")).alias("_burst")
    )
    burst_events = materialize(
        join_lookup(events, bursts, ["customer_id", "_period"], "inner")
    )
    admitted_counts = _compute_admitted_counts(
        burst_events.groupBy(*_BURST_KEYS, "_time").agg(count("*").alias("_count")),
        limit,
    )

    customer_time_keys = ["customer_id", "_time"]
    candidates = join_lookup(
        burst_events, admitted_counts.drop("_burst"), customer_time_keys, "inner"
    )
    ranked = top_n_per_group(
        candidates,
        customer_time_keys,
        ["transaction_id"],
        limit.max_transactions,
        "_turn",
    )
    admitted = ranked.filter("_turn <= _count").select(
        "transaction_id", lit(True).alias("admitted")
    )
    burst_decisions = (
        burst_events.select(*EVENT_COLUMNS)
        .join(admitted, "transaction_id", "left")
        .fillna(False, ["admitted"])
    )
    non_burst_events = join_lookup(
        events, periods, ["customer_id", "_period"], "left_anti"
    )
    return burst_decisions.unionByName(
        non_burst_events.select(*EVENT_COLUMNS, lit(True).alias("admitted"))
    )


def with_remaining_quota(
    decisions: DataFrame, limit: VelocityLimit = VelocityLimit()
) -> DataFrame:
    """Add the quota remaining immediately after each decision.

    Admitted rows are partitioned into spans of a fixed number of windows, so the limit bounds the partition size.
    """
    event_time = col("_time")
    span_micros = _WINDOWS_PER_SPAN * limit.window_micros
    spans = sequence(
        _floor_div(event_time, span_micros),
        _floor_div(event_time + limit.window_micros, span_micros),
    )
    admitted = decisions.filter("admitted").withColumn(
        "_time", epoch_micros("txn_date")
    )
    span_events = admitted.select("*", posexplode(spans).alias("_is_context", "_span"))
    span_window = Window.partitionBy("customer_id", "_span")
    running_count = row_number().over(span_window.orderBy(event_time, "transaction_id"))
    expired_count = count("*").over(
        span_window.orderBy(event_time).rangeBetween(
            Window.unboundedPreceding, -limit.window_micros - 1
        )
    )
    with_quota = span_events.withColumn(
        "remaining",
        (limit.max_transactions - running_count + expired_count).cast("int"),
    )
    rejected = decisions.filter("not admitted").withColumn("remaining", lit(0))
    return (
        with_quota.filter("_is_context = 0").select(*rejected.columns).union(rejected)
    )


def hourly_quota(
    decisions: DataFrame, limit: VelocityLimit = VelocityLimit()
) -> DataFrame:
    """Return each customer's quota usage at every hour boundary whose window, bounds included, has a transaction."""
    window_end = col("txn_date") + make_dt_interval(secs=lit(limit.window_seconds))
    hours = sequence(hour_start("txn_date"), window_end, expr("interval 1 hour"))
    hourly_decisions = decisions.withColumn("checked_at", explode(hours)).filter(
        "checked_at >= txn_date"
    )
    admitted_count = count_if("admitted")
    return hourly_decisions.groupBy("customer_id", "checked_at").agg(
        admitted_count.alias("admitted_count"),
        count_if(~col("admitted")).alias("rejected_count"),
        greatest(limit.max_transactions - admitted_count, lit(0))
        .cast("int")
        .alias("remaining"),
    )


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _find_over_limit_periods(events: DataFrame, limit: VelocityLimit) -> DataFrame:
    """Return both periods of every adjacent pair in which a customer's combined count exceeds the limit."""
    period = col("_period")
    pairs = events.select(
        "customer_id", explode(array(period, period + 1)).alias("_period")
    )
    over_limit = (
        pairs.groupBy("customer_id", "_period")
        .count()
        .filter(col("count") > limit.max_transactions)
    )
    return over_limit.select(
        "customer_id", explode(array(period - 1, period)).alias("_period")
    ).distinct()


def _compute_admitted_counts(
    request_counts: DataFrame, limit: VelocityLimit
) -> DataFrame:
    """Return the timestamps with at least one admission, with ``_count`` reduced to the number admitted."""
    segment_schema = (
        request_counts.drop("_count")
        .withColumn("_instants", lit(None).cast("binary"))
        .schema
    )
    segments = request_counts.orderBy(*_BURST_KEYS, "_time").mapInArrow(
        _pack_segments, segment_schema
    )
    sorted_segments = segments.repartition(*_BURST_KEYS).sortWithinPartitions(
        *_BURST_KEYS, "_time"
    )
    return sorted_segments.mapInArrow(
        partial(_replay_segments, limit=limit), request_counts.schema
    )


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each burst in a batch into a *segment*: one row with its start time and serialized timestamps and counts."""
    for batch in batches:
        time_counts = np.stack([batch["_time"].to_numpy(), batch["_count"].to_numpy()])
        encoded_keys = np.stack(
            [batch[name].dictionary_encode().indices.to_numpy() for name in _BURST_KEYS]
        )
        start_indices = np.flatnonzero(np.diff(encoded_keys, prepend=-1).any(axis=0))
        segments = pa.array(
            [
                segment.tobytes()
                for segment in np.hsplit(time_counts, start_indices[1:])
            ],
            pa.binary(),
        )
        yield batch.take(start_indices).drop_columns("_count").append_column(
            "_instants", segments
        )


def _replay_segments(
    batches: Iterator[pa.RecordBatch], limit: VelocityLimit
) -> Iterator[pa.RecordBatch]:
    """Replay the segments in order. Only the expiry times of consumed quota carry over between segments."""
    burst_key, expiries = None, deque()
    for batch in batches:
        admissions = []
        for index, segment in enumerate(batch.to_pylist()):
            if burst_key != (burst_key := [segment[name] for name in _BURST_KEYS]):
                expiries.clear()
            timestamps, request_counts = np.frombuffer(
                segment["_instants"], np.int64
            ).reshape(2, -1)
            admissions += [
                (index, *admission)
                for admission in _replay_segment(
                    timestamps.data, request_counts.data, expiries, limit
                )
            ]
        segment_indices, timestamps, counts = (
            np.array(admissions, np.int64).reshape(-1, 3).T
        )
        yield pa.record_batch(
            {name: batch[name].take(segment_indices) for name in _BURST_KEYS}
            | {"_time": timestamps, "_count": counts}
        )


def _replay_segment(
    timestamps: Sequence[int],
    request_counts: Sequence[int],
    expiries: deque[int],
    limit: VelocityLimit,
) -> Iterator[tuple[int, int]]:
    index = 0
    while index < len(timestamps):
        while expiries and expiries[0] < timestamps[index]:
            expiries.popleft()
        if admitted_count := min(
            limit.max_transactions - len(expiries), request_counts[index]
        ):
            yield timestamps[index], admitted_count
            expiries.extend([timestamps[index] + limit.window_micros] * admitted_count)
            index += 1
        else:
            index = bisect_right(timestamps, expiries[0], index)
