"""Streaming jobs that score incoming transactions or vectors against a saved index."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, flatten, get, sort_array

from oddspend.functions.text import clean_text
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.alerts import build_alerts, select_flagged
from oddspend.operators.detectors.scores import (
    DetectorSettings,
    neighbor_scores,
    score_distances,
)
from oddspend.operators.embedding import Encoder, HashingEncoder, embed_text
from oddspend.operators.search.joins import (
    nearest,
    find_nearest_predecessors,
    select_keys_and_vectors,
)
from oddspend.operators.search.points import VECTOR_KEY, as_points, as_queries
from oddspend.operators.search.selection import HITS
from oddspend.sources import schemas
from oddspend.sources.run_log import RunTimer, RunLog
from oddspend.sources.scratch import materialize, materialize_with_count
from oddspend.sources.vector_index import VectorIndex
from oddspend.streaming.job import DeduplicationJob, StreamJob


class StreamingAlertJob(DeduplicationJob):
    """Appends an alert to ``alerts`` for each incoming transaction whose text is anomalous relative to the index.

    Each alert is timestamped with its transaction's ``received_at``. The index is not modified. Metrics are
    recorded once per batch in ``run_log``, which defaults to a log in the job's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index_path: str,
        stop_words: Collection[str] = (),
        encoder: Encoder = HashingEncoder(),
        settings: DetectorSettings = DetectorSettings(),
        run_log: RunLog | None = None,
    ):
        super().__init__(spark, folder)
        self.index = VectorIndex.load(spark, index_path)
        self.stop_words = stop_words
        self.encoder = encoder
        self.settings = settings
        self.alerts = self.table("alerts")
        self.run_log = run_log or RunLog(spark, f"{folder}/run_metrics")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        timer = RunTimer()
        clean_text_expr = clean_text("description", self.stop_words)
        with timer.stage("preprocessing"):
            deduped_df = batch_df.filter("is_first and transaction_id is not null")
            cleaned_df, count = materialize_with_count(
                deduped_df.withColumn("cleaned_description", clean_text_expr)
            )
        with timer.stage("embedding"):
            queries = as_queries(
                materialize(embed_text(cleaned_df, encoder=self.encoder)),
                self.index.settings.dimension,
            )
        with timer.stage("detection"):
            flagged_df = select_flagged(
                neighbor_scores(queries, self.index.points(), self.settings)
            )
            num_alerts = self.alerts.add(
                build_alerts(flagged_df, col("received_at")), batch_id
            ).count_batch(batch_id)
        # Namespace the batch ID, since other streams may share the log and use the same IDs.
        log_batch_id = f"{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}_{batch_id}"
        self.run_log.add(
            timer.readings(transactions=count, anomalies=num_alerts, alerts=num_alerts),
            log_batch_id,
        )

    def tidy(self) -> None:
        super().tidy()
        self.run_log.tidy()


class ScoreAndIndexJob(StreamJob):
    """Scores each incoming vector against all earlier vectors, then appends it to the index.

    A new pattern therefore stops being flagged once it is common. The index must be numbered and its entries
    must have an ``arrival_no``. Scores are written to ``scores``, and invalid vectors to the index's rejected rows.
    """

    schema = schemas.INBOX_VECTORS
    arrival_order = ("arrival_no",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index_path: str,
        settings: DetectorSettings = DetectorSettings(),
    ):
        super().__init__(spark, folder)
        self.index = VectorIndex.load(spark, index_path)
        if not self.index.settings.numbered:
            raise ValueError(
                "Arriving vectors may lack or repeat ids, so they need a numbered index"
            )
        self.settings = settings
        self.scores = self.table("scores")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        # Write scores before updating the index, so a replayed batch is never scored against itself.
        if not self.scores.has(batch_id):
            self.scores.add(self._score(batch_df), batch_id)
        self.index.append(
            batch_df.select("transaction_id", "arrival_no", EMBEDDING),
            batch_id,
            order_by="arrival_no",
        )

    def _score(self, batch_df: DataFrame) -> DataFrame:
        k = self.settings.neighbors
        corpus = self.index.points()
        incoming = as_points(
            batch_df, "arrival_no", self.index.settings.dimension, listed=k
        )
        knn_df = nearest(
            select_keys_and_vectors(incoming),
            corpus,
            k,
            probes=self.settings.probes_for(corpus),
        )
        knn_df = materialize(
            knn_df.select(VECTOR_KEY, col(HITS)["distance"].alias("to_indexed"))
        )
        radii_df = knn_df.select(VECTOR_KEY, get("to_indexed", k - 1).alias("reach"))
        joined_df = incoming.spread(knn_df).join(
            find_nearest_predecessors(incoming, radii_df, k), "arrival_no", "left"
        )
        candidate_distances = flatten(
            array_compact(array("to_indexed", col(HITS)["distance"]))
        )
        scored_df = score_distances(
            joined_df, F.slice(sort_array(candidate_distances), 1, k), self.settings
        )
        return scored_df.select(
            "arrival_no", "avg_distance", "anomaly_score", "is_anomalous"
        )
