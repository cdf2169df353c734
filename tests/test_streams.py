"""Streaming recovery tests: each job receives three batches and crashes between two writes of the second."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from oddspend.operators.features import amount_profiles
from oddspend.operators.ordering import split_into_range_batches
from oddspend.operators.velocity import VelocityLimit
from oddspend.queries import search_sql, streams_sql
from oddspend.queries.inputs import (
    history,
    save_numbered_index,
    save_text_index,
    stop_words,
    table,
)
from oddspend.session import clone_session
from oddspend.sources import schemas
from oddspend.streaming.alerts import AlertRateLimiter, AlertStatusTracker
from oddspend.streaming.intake import InboxValidationJob
from oddspend.streaming.job import MAX_BATCH_BYTES, StreamJob
from oddspend.streaming.payments import (
    HourlyMonitor,
    StreamingFeatureJob,
    VelocityLimiter,
)
from oddspend.streaming.scoring import ScoreAndIndexJob, StreamingAlertJob
from tests.building import START, make_df
from tests.comparing import assert_same_rows, collect_as_dict, run_sql
from tests.failures import fail_before_commit


def feed_stream(job, df) -> None:
    df.write.mode("append").parquet(f"{job.folder}/landing")
    job.catch_up(f"{job.folder}/landing")


@pytest.fixture
def run_with_crash(spark, awkward_tables):
    def run(job, source_table: str, failing_table: str) -> None:
        first, second, third = split_into_range_batches(
            table(spark, awkward_tables, source_table), job.arrival_order[0], 3
        )
        feed_stream(job, first)
        with fail_before_commit(failing_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            feed_stream(job, second)
        feed_stream(job, third)
        job.finish()

    return run


@pytest.fixture
def assert_as_stated(awkward_tables):
    def assert_matches_sql(df, sql: str) -> None:
        expected = run_sql(sql, awkward_tables)
        assert_same_rows(df.select(expected.column_names), expected)

    return assert_matches_sql


def test_rows_are_routed_exactly_once(spark, folder, run_with_crash, assert_as_stated):
    job = InboxValidationJob(spark, folder)
    run_with_crash(job, "txn_inbox", "quarantine")
    routes_df = job.routes().withColumn("failed_rules", array_join("failed_rules", ","))
    assert_as_stated(routes_df, streams_sql.STREAM_VALIDATE)
    assert dict(job.accepted.read().dtypes)["txn_date"] == "timestamp_ntz"


@pytest.mark.parametrize("unfinished", ["alerts", "run_metrics"])
def test_alerts_are_written_exactly_once(
    spark, folder, awkward_tables, run_with_crash, assert_as_stated, unfinished
):
    with pytest.raises(FileNotFoundError):
        StreamingAlertJob(spark, folder, f"{folder}/index")
    index_path = save_text_index(spark, awkward_tables, f"{folder}/index")
    job = StreamingAlertJob(
        spark, folder, index_path, stop_words(spark, awkward_tables)
    )
    run_with_crash(job, "txn_inbox", unfinished)
    logged_totals = (
        job.run_log.read()
        .agg(F.sum("transactions_processed"), F.sum("alerts_generated"))
        .first()
    )
    input_ids_df = (
        table(spark, awkward_tables, "txn_inbox")
        .select("transaction_id")
        .dropna()
        .distinct()
    )
    assert logged_totals == (input_ids_df.count(), job.alerts.count())
    assert_as_stated(
        job.alerts.read().select("*", "evidence.avg_distance"),
        streams_sql.STREAM_SCORE_AND_ALERT,
    )


def test_quota_state_recovers_after_crash(
    spark, folder, run_with_crash, assert_as_stated
):
    job = VelocityLimiter(spark, folder)
    run_with_crash(job, "txn_inbox", "decisions")
    assert_as_stated(job.decisions(), streams_sql.STREAM_VELOCITY_LIMIT)


def test_quota_state_spans_batches_and_expires_when_idle(spark, folder):
    def make_inbox_df(*events):
        def make_row(arrival_minute: int, customer_id: str, event_minute: int) -> tuple:
            received_at = START + timedelta(minutes=arrival_minute)
            paid_at = START + timedelta(minutes=event_minute)
            return (
                arrival_minute,
                received_at,
                "file",
                f"{customer_id}{event_minute}",
                customer_id,
                None,
                str(paid_at),
            )

        return make_df(spark, schemas.INBOX, [make_row(*event) for event in events])

    job = VelocityLimiter(
        spark, folder, VelocityLimit(1, 3_600), lateness=timedelta(minutes=10)
    )
    feed_stream(job, make_inbox_df((5, "A", 5), (9, "A", 0), (12, "B", 12)))
    assert collect_as_dict(job.decisions(), "transaction_id", "decision") == {
        "A0": "admitted"
    }
    feed_stream(
        job,
        make_inbox_df((13, "B", 11), (30, "A", 1), (200, "C", 200), (300, "D", 300)),
    )
    admitted = dict.fromkeys(["A0", "B11", "C200"], "admitted")
    not_admitted = {"A5": "rejected", "B12": "rejected", "A1": "untimely"}
    assert (
        collect_as_dict(job.decisions(), "transaction_id", "decision")
        == admitted | not_admitted
    )
    assert [row.customer_id for row in job.quota_in_use.read().collect()] == ["C"]


def test_feature_rows_are_appended_exactly_once(
    spark, folder, awkward_tables, run_with_crash, assert_as_stated
):
    job = StreamingFeatureJob(
        spark, folder, amount_profiles(history(spark, awkward_tables))
    )
    run_with_crash(job, "txn_inbox", "features")
    assert_as_stated(job.features.read(), streams_sql.STREAM_FEATURES)
    assert job.untimely.count() > 0 and job.waiting.count() == 0


def test_hourly_metrics_are_not_double_counted(
    spark, folder, run_with_crash, assert_as_stated
):
    job = HourlyMonitor(spark, folder)
    run_with_crash(job, "txn_inbox", "hours")
    assert_as_stated(job.figures(), streams_sql.STREAM_HOURLY_MONITOR)


def test_status_updates_are_not_double_counted(
    spark, folder, awkward_tables, run_with_crash, assert_as_stated
):
    job = AlertStatusTracker(spark, folder, table(spark, awkward_tables, "alert_log"))
    run_with_crash(job, "alert_updates", "rejected")
    assert_as_stated(job.statuses(), streams_sql.STREAM_ALERT_STATUS)
    (applied_count,) = job.statuses().agg(F.sum("update_count")).first()
    assert (
        applied_count + job.rejected.count()
        == table(spark, awkward_tables, "alert_updates").distinct().count()
    )


def test_vectors_are_indexed_exactly_once(
    spark, folder, awkward_tables, run_with_crash, assert_as_stated
):
    job = ScoreAndIndexJob(
        spark, folder, save_numbered_index(spark, awkward_tables, f"{folder}/index")
    )
    run_with_crash(job, "inbox_vectors", "vectors")
    assert_as_stated(job.scores.read(), streams_sql.STREAM_SCORE_AND_INDEX)
    assert_as_stated(
        job.index.entries(),
        f"SELECT slot, arrival_no FROM ({search_sql.APPEND_TO_INDEX})",
    )


def test_daily_alert_count_recovers_after_crash(
    spark, folder, run_with_crash, assert_as_stated
):
    job = AlertRateLimiter(spark, folder, per_day=4)
    run_with_crash(job, "alert_log", "outgoing")
    decisions_df = job.decisions.read()
    assert_as_stated(decisions_df, streams_sql.STREAM_ALERT_CAP.replace("1000", "4"))
    assert job.outgoing.count() == decisions_df.filter("decision = 'passed'").count()
    assert not decisions_df.filter("decision = 'over_cap'").isEmpty()


def test_backlog_is_split_into_micro_batches_with_bounded_folder_count(spark, tmp_path):
    class RecordingJob(StreamJob):
        schema = "number long"

        def __init__(self, *args):
            super().__init__(*args)
            self.every, self.latest = self.table("every"), self.table("latest")

        def process(self, batch_df, batch_id: str) -> None:
            self.every.add(batch_df, batch_id)
            self.latest.replace(batch_df, batch_id)

    (tmp_path / "landing").mkdir()
    for i in range(50):
        pq.write_table(pa.table({"number": [i]}), tmp_path / "landing" / f"{i}.parquet")
    job = RecordingJob(clone_session(spark, {MAX_BATCH_BYTES: 1}), str(tmp_path))
    job.catch_up(f"{tmp_path}/landing")
    assert (
        sorted(row.number for row in job.every.read().collect())
        == list(range(job.every.count()))
        == list(range(50))
    )
    assert job.latest.has("batch_49") and job.latest.count() == 1
    for table_path in (job.every.path, job.latest.path):
        assert (
            len([*Path(table_path).glob("table_part=*")])
            == len([*Path(table_path).glob("_manifests/*.json")])
            < 16
        )
