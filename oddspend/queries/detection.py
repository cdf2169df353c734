"""Queries that run the detection jobs and the individual detectors."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, isnull, when

from oddspend.functions.times import parse_moment
from oddspend.functions.vectors import DEFAULT_DIMENSION
from oddspend.operators.detectors import (
    dbscan,
    forest,
    local_density,
    one_class,
    scores,
)
from oddspend.operators.detectors.scores import DetectorSettings
from oddspend.operators.patterns import cluster_profiles
from oddspend.operators.relational import literal_table, find_new_rows
from oddspend.operators.search.kmeans import partition_into_cells
from oddspend.plans import registered_forest
from oddspend.plans.batch_scoring import BatchScorer
from oddspend.plans.detection import DetectionJob, JobSettings, score_own_entries
from oddspend.plans.preprocessing import spending_vectors
from oddspend.plans.reports import write_anomaly_report
from oddspend.queries.inputs import (
    COSINE_INDEX,
    RUN_TIME,
    history,
    load_history,
    load_new_and_stored_vectors,
    new_transactions,
    resolve_output_dir,
    save_text_index,
    stop_words,
    load_stored_points,
    table,
    copy_alert_log,
)
from oddspend.sources.csv_tables import read_transactions
from oddspend.sources.model_registry import ModelRegistry
from oddspend.sources.table import Table
from oddspend.sources.vector_index import IndexSettings, VectorIndex

# A cluster stays connected if most of its edges are found, so clustering needs fewer probes than scoring.
_CLUSTER_PROBES = 4
_NEIGHBOR_VERDICT = ("avg_distance", "anomaly_score", "is_anomalous")
_ALL_VERDICTS = (
    *_NEIGHBOR_VERDICT,
    *scores.DETECTOR_COLUMNS["clustering"],
    *scores.DETECTOR_COLUMNS["combined"],
)
_RUN_SUMMARY = """
    total_transactions long, anomalies_detected long, alerts_generated long, log_entries long,
    processing_time_seconds double"""


def end_to_end_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the detection job and return each transaction's text-based anomaly score and alert ID, if any."""
    return _run_detection(
        spark, data_dir, resolve_output_dir(spark, output_dir), COSINE_INDEX
    )


def end_to_end_detection_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the detection job on an IVF index, for tables too large for exact search. Scores are never underestimated."""
    ivf_settings = replace(COSINE_INDEX, index_type="ivf", cells=None)
    return _run_detection(
        spark, data_dir, resolve_output_dir(spark, output_dir), ivf_settings
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the detection job after the embedding stage, restart it twice, and return the final run summary."""
    transactions = table(spark, data_dir, "txn_history")
    stopped_job = _build_detection_job(
        spark, data_dir, resolve_output_dir(spark, output_dir), COSINE_INDEX
    )
    stopped_job.run(transactions, stages=("preprocess", "embed"))
    for _ in range(2):
        restarted_job = DetectionJob(
            spark, stopped_job.folder, stopped_job.settings, stopped_job.alert_log
        )
        restarted_job.run(transactions)
    return literal_table(spark, [restarted_job.summary()], _RUN_SUMMARY)


def refresh_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the detection job, append new inbox transactions, and compare with a rerun dated one day later."""
    folder = resolve_output_dir(spark, output_dir)
    history_df = table(spark, data_dir, "txn_history")
    landing_dir = f"{folder}/input"
    job = _build_detection_job(spark, data_dir, folder, COSINE_INDEX)
    history_df.write.parquet(landing_dir)
    job.run(read_transactions(spark, landing_dir))
    alias_exprs = "avg_distance as previous_distance", "is_anomalous as was_flagged"
    previous_scores = job.scores.read().selectExpr("transaction_id", *alias_exprs)

    inbox_df = new_transactions(spark, data_dir).withColumn(
        "txn_date", parse_moment("txn_date")
    )
    find_new_rows(history_df, inbox_df, ["transaction_id"]).to(
        history_df.schema
    ).write.mode("append").parquet(landing_dir)
    job = DetectionJob(
        spark,
        folder,
        replace(job.settings, run_time=RUN_TIME + timedelta(days=1)),
        job.alert_log,
    )
    job.run(read_transactions(spark, landing_dir))

    joined = job.results().join(previous_scores, "transaction_id", "left")
    change = when(isnull("was_flagged"), "new").when(
        col("was_flagged") & ~col("is_anomalous"), "cleared"
    )
    return joined.select(
        "transaction_id",
        "previous_distance",
        *_NEIGHBOR_VERDICT,
        change.otherwise("kept").alias("change"),
        "alert_id",
    )


def detect_from_saved_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all transactions, scoring those with a stored embedding against a saved index."""
    folder = resolve_output_dir(spark, output_dir)
    vectors = table(spark, data_dir, "txn_vectors")
    VectorIndex.build(vectors, f"{folder}/index", COSINE_INDEX)
    scored = score_own_entries(
        VectorIndex.load(spark, f"{folder}/index"), vectors, DetectorSettings()
    )
    scored = _store_and_report(scored, DetectorSettings(), folder).select(
        "transaction_id", *_NEIGHBOR_VERDICT
    )
    return scores.attach_scores(
        history(spark, data_dir, "customer_id", "description"), scored
    )


def score_new_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score inbox transactions against the saved history index and cluster them within the batch."""
    folder = resolve_output_dir(spark, output_dir)
    scorer = BatchScorer(
        spark,
        save_text_index(spark, data_dir, f"{folder}/index"),
        stop_words(spark, data_dir),
    )
    results = scorer.run(new_transactions(spark, data_dir), folder, RUN_TIME)
    return results.select("transaction_id", "amount_zscore", *_ALL_VERDICTS)


def score_new_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new vectors by distance to the stored vectors, including the nearest neighbours as evidence."""
    return scores.neighbor_scores(*load_new_and_stored_vectors(spark, data_dir)).select(
        "arrival_no",
        "transaction_id",
        array_join("nearest_neighbors", ",").alias("nearest_neighbors"),
        F.round(get("nearest_distances", 0), 6).alias("nearest_distance"),
        *_NEIGHBOR_VERDICT,
    )


def neighbor_scores_similarity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the legacy rule that flags high mean similarity, for comparison with legacy results."""
    points = load_stored_points(spark, data_dir)
    settings = DetectorSettings(measure="similarity", anomaly_threshold=0.95)
    scored = scores.neighbor_scores(points, points, settings, evidence="none")
    return scored.select("transaction_id", *_NEIGHBOR_VERDICT).withColumnRenamed(
        "avg_distance", "avg_similarity"
    )


def neighbor_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbour scores by probing only the nearest IVF cells, for tables too large for exact search."""
    points = partition_into_cells(load_stored_points(spark, data_dir))
    return scores.neighbor_scores(points, points, evidence="none").select(
        "transaction_id", *_NEIGHBOR_VERDICT
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the neighbour detector's anomaly count, score distribution and settings for the stored vectors."""
    folder = resolve_output_dir(spark, output_dir)
    points = load_stored_points(spark, data_dir)
    scored = (
        Table(spark, f"{folder}/scores")
        .replace(scores.neighbor_scores(points, points))
        .read()
    )
    return write_anomaly_report(
        scored, DetectorSettings(), f"{folder}/anomaly_report.json", RUN_TIME
    )


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transaction embeddings with DBSCAN, labelling unclustered points as noise."""
    return dbscan.dbscan(load_stored_points(spark, data_dir, listed=1))


def dbscan_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate DBSCAN by probing only the nearest IVF cells, for tables too large for exact clustering."""
    points = partition_into_cells(load_stored_points(spark, data_dir, listed=1))
    clusters = dbscan.dbscan(points, probes=_CLUSTER_PROBES)
    return clusters.select(
        "transaction_id",
        "cluster_no",
        (col("cluster_no") == dbscan.NOISE).alias("is_noise"),
    )


def dbscan_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster and noise counts for radii from 0.1 to 0.4, to help tune the DBSCAN radius."""
    sweep = dbscan.radius_sweep(
        load_stored_points(spark, data_dir, listed=1), (0.1, 0.2, 0.3, 0.4)
    )
    return sweep.select(
        F.round(col("radius") * 10).cast("int").alias("radius_tenths"),
        *sweep.columns[1:],
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DBSCAN cluster's size, top category, and customer, merchant and known fraud counts."""
    history_df = history(
        spark, data_dir, "customer_id", "merchant_id", "category", "is_fraud"
    )
    return cluster_profiles(dbscan_clusters(spark, data_dir), history_df)


def cluster_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the clustering detector: flag noise points and score the rest by distance to their cluster centroid."""
    settings = DetectorSettings(use_clustering=True)
    scored = scores.cluster_scores(
        load_stored_points(spark, data_dir, listed=1), settings
    )
    return _store_and_report(scored, settings, resolve_output_dir(spark, output_dir))


def ensemble_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the neighbour, clustering and combined scores and flags for each stored vector."""
    points = load_stored_points(spark, data_dir)
    settings = DetectorSettings(use_clustering=True)
    scored = scores.detect_anomalies(points, points, settings)
    saved_scores = _store_and_report(
        scored, settings, resolve_output_dir(spark, output_dir)
    )
    return saved_scores.select("transaction_id", *_ALL_VERDICTS)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored vectors with an isolation forest and flag the most anomalous 1%."""
    return forest.fit_on_points(load_stored_points(spark, data_dir, listed=1))[1]


def forest_on_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical transactions with an isolation forest on amount, time and merchant features."""
    vectors = spending_vectors(
        load_history(
            spark, data_dir, "customer_id", "merchant_id", "txn_date", "amount"
        )
    )
    return forest.fit_on_rows(vectors)[1].drop("anomaly_score")


def score_with_registered_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register an isolation forest, then score new vectors with its latest version."""
    registry = ModelRegistry(spark, f"{resolve_output_dir(spark, output_dir)}/registry")
    registry.start_from(table(spark, data_dir, "model_registrations"))
    stored_vectors = table(spark, data_dir, "txn_vectors")
    new_vectors = table(spark, data_dir, "inbox_vectors")
    registered_forest.train_and_register(
        stored_vectors, DEFAULT_DIMENSION, registry, "vector_forest"
    )
    scored = registered_forest.score_with_latest(new_vectors, registry, "vector_forest")
    return scored.select(
        "arrival_no", "model_version", "isolation_score", "threshold", "is_anomalous"
    )


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored vector's local outlier factor (LOF) and flag the top 1%."""
    return local_density.local_outlier_factor(load_stored_points(spark, data_dir))


def one_class_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-class SVM on the stored vectors and score each by its distance outside the decision boundary."""
    return one_class.one_class_svm(load_stored_points(spark, data_dir, listed=1))


def _build_detection_job(
    spark: SparkSession, data_dir: str, folder: str, index: IndexSettings
) -> DetectionJob:
    settings = JobSettings(stop_words(spark, data_dir), index=index, run_time=RUN_TIME)
    return DetectionJob(
        spark, folder, settings, copy_alert_log(spark, data_dir, folder)
    )


def _run_detection(
    spark: SparkSession, data_dir: str, folder: str, index: IndexSettings
) -> DataFrame:
    job = _build_detection_job(spark, data_dir, folder, index)
    job.run(table(spark, data_dir, "txn_history"))
    return job.results().select("transaction_id", *_NEIGHBOR_VERDICT, "alert_id")


def _store_and_report(
    scored: DataFrame, settings: DetectorSettings, folder: str
) -> DataFrame:
    saved_scores = Table(scored.sparkSession, f"{folder}/scores").replace(scored).read()
    write_anomaly_report(
        saved_scores, settings, f"{folder}/anomaly_report.json", RUN_TIME
    )
    return saved_scores
