"""Queries that replay a stored table through a streaming job, stopping and resuming it between input batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, zeroifnull

from oddspend.operators.features import amount_profiles
from oddspend.operators.run_metrics import COUNTERS, TIMINGS
from oddspend.plans.batch_scoring import BatchScorer
from oddspend.queries.inputs import (
    RUN_TIME,
    history,
    new_transactions,
    resolve_output_dir,
    save_numbered_index,
    save_text_index,
    stop_words,
    table,
)
from oddspend.sources.run_log import RunLog
from oddspend.sources.table import Table
from oddspend.streaming.alerts import AlertRateLimiter, AlertStatusTracker
from oddspend.streaming.intake import InboxValidationJob
from oddspend.streaming.payments import (
    HourlyMonitor,
    StreamingFeatureJob,
    VelocityLimiter,
)
from oddspend.streaming.scoring import ScoreAndIndexJob, StreamingAlertJob


def stream_score_and_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming transactions against the saved index and return the alerts, each raised exactly once."""
    base_dir = resolve_output_dir(spark, output_dir)
    job = StreamingAlertJob(
        spark,
        base_dir,
        save_text_index(spark, data_dir, f"{base_dir}/index"),
        stop_words(spark, data_dir),
    )
    job.replay(table(spark, data_dir, "txn_inbox"))
    alerts_df = job.alerts.read()
    return alerts_df.select(
        "alert_id",
        "transaction_id",
        "raised_at",
        "customer_id",
        "evidence.avg_distance",
        "status",
    )


def monitored_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the inbox in batch and streaming modes and return the total timings and counters for each."""
    base_dir = resolve_output_dir(spark, output_dir)
    stopwords = stop_words(spark, data_dir)
    index_path = save_text_index(spark, data_dir, f"{base_dir}/index")
    run_log = RunLog(spark, f"{base_dir}/run_metrics").start_from(
        table(spark, data_dir, "run_metrics")
    )
    pre_batch_run_id = run_log.last_run_id()
    scorer = BatchScorer(spark, index_path, stopwords, run_log=run_log)
    scorer.run(new_transactions(spark, data_dir), f"{base_dir}/batch", RUN_TIME)
    pre_stream_run_id = run_log.last_run_id()
    stream_job = StreamingAlertJob(
        spark, f"{base_dir}/stream", index_path, stopwords, run_log=run_log
    )
    stream_job.replay(table(spark, data_dir, "txn_inbox"))

    def aggregate_metrics(mode: str, runs_df: DataFrame) -> DataFrame:
        sums = (zeroifnull(F.sum(name)).alias(name) for name in (*COUNTERS, *TIMINGS))
        return runs_df.agg(
            lit(mode).alias("mode"), count("*").alias("record_count"), *sums
        )

    new_runs_df = run_log.read().filter(col("run_id") > pre_batch_run_id)
    is_stream_run = col("run_id") > pre_stream_run_id
    return aggregate_metrics("batch", new_runs_df.filter(~is_stream_run)).union(
        aggregate_metrics("stream", new_runs_df.filter(is_stream_run))
    )


def stream_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return whether each incoming row was accepted or quarantined, and which default rules it failed."""
    job = InboxValidationJob(spark, resolve_output_dir(spark, output_dir))
    job.replay(table(spark, data_dir, "txn_inbox"))
    return job.routes().withColumn("failed_rules", array_join("failed_rules", ","))


def stream_velocity_limit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rate-limit each customer to 100 transactions per hour, in event-time order, and return the decisions."""
    job = VelocityLimiter(spark, resolve_output_dir(spark, output_dir))
    job.replay(table(spark, data_dir, "txn_inbox"))
    return job.decisions()


def stream_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich transactions with the time since the customer's previous one and an amount z-score against history."""
    base_dir = resolve_output_dir(spark, output_dir)
    history_df = history(spark, data_dir, "customer_id", "amount")
    job = StreamingFeatureJob(
        spark,
        base_dir,
        Table(spark, f"{base_dir}/profiles")
        .replace(amount_profiles(history_df))
        .read(),
    )
    job.replay(table(spark, data_dir, "txn_inbox"))
    return job.features.read()


def stream_hourly_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate volume, amounts and labelled fraud by hour and category, accepting data up to one day late."""
    job = HourlyMonitor(spark, resolve_output_dir(spark, output_dir))
    job.replay(table(spark, data_dir, "txn_inbox"))
    return job.figures()


def stream_alert_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current status of each updated alert, handling late and duplicate updates."""
    job = AlertStatusTracker(
        spark,
        resolve_output_dir(spark, output_dir),
        table(spark, data_dir, "alert_log"),
    )
    job.replay(table(spark, data_dir, "alert_updates"))
    return job.statuses()


def stream_score_and_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming vector against all earlier vectors, then append it to the index."""
    base_dir = resolve_output_dir(spark, output_dir)
    job = ScoreAndIndexJob(
        spark, base_dir, save_numbered_index(spark, data_dir, f"{base_dir}/index")
    )
    job.replay(table(spark, data_dir, "inbox_vectors"))
    return job.scores.read()


def stream_alert_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward only the first 1,000 high-confidence alerts per day and return the decision for each alert."""
    job = AlertRateLimiter(spark, resolve_output_dir(spark, output_dir))
    job.replay(table(spark, data_dir, "alert_log"))
    return job.decisions.read()
