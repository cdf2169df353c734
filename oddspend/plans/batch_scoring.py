"""Score batches of new transactions against the saved vector index of historical transactions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddspend.functions.times import moment, utc_now
from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.alerts import compact_alerts, select_flagged
from oddspend.operators.detectors.scores import (
    DetectorSettings,
    attach_scores,
    detect_anomalies,
)
from oddspend.operators.embedding import Encoder, HashingEncoder, embed_text
from oddspend.operators.relational import require_columns
from oddspend.operators.search.points import Points
from oddspend.plans.preprocessing import preprocess
from oddspend.session import run_concurrently
from oddspend.sources.csv_tables import write_csv
from oddspend.sources.run_log import RunTimer, RunLog
from oddspend.sources.scratch import materialize
from oddspend.sources.table import Table
from oddspend.sources.vector_index import VectorIndex

Preprocessor = Callable[[DataFrame], DataFrame]
Detector = Callable[[Points, Points], DataFrame]


class BatchScorer:
    """Score batches using neighbours from a read-only index. Features and clusters come from the batch alone.

    A ``preprocessor`` must add ``cleaned_description``, and the ``encoder`` must match the one used to build
    the index. A ``detector`` takes the batch points and the index points and returns scores per id. Each
    :meth:`run` is recorded in ``run_log``, which defaults to a log in the run's output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_path: str,
        stop_words: Collection[str] = (),
        settings: DetectorSettings = DetectorSettings(use_clustering=True),
        preprocessor: Preprocessor | None = None,
        encoder: Encoder = HashingEncoder(),
        detector: Detector | None = None,
        run_log: RunLog | None = None,
    ):
        self.spark = spark
        self.index = VectorIndex.load(spark, index_path)
        self.preprocessor = preprocessor or partial(preprocess, stop_words=stop_words)
        self.encoder = encoder
        self.detector = detector or partial(detect_anomalies, settings=settings)
        self.run_log = run_log

    def score(self, batch: DataFrame) -> DataFrame:
        """Return the preprocessed batch with its scores."""
        return self._score(batch, RunTimer())

    def run(
        self, batch: DataFrame, output_dir: str, run_time: datetime | None = None
    ) -> DataFrame:
        """Score a batch, write the results as CSV, and store a compact alert for each anomalous row."""
        timer = RunTimer()
        results = self._score(batch, timer)
        flagged = select_flagged(
            results, "is_anomalous" if "is_anomalous" in results.columns else None
        )
        alerts = compact_alerts(flagged, moment(run_time or utc_now()))
        result_count, alert_count = run_concurrently(
            self.spark,
            lambda: write_csv(results, f"{output_dir}/detection_results").count(),
            lambda: Table(self.spark, f"{output_dir}/alerts").replace(alerts).count(),
        )
        run_log = self.run_log or RunLog(self.spark, f"{output_dir}/run_metrics")
        run_log.add(
            timer.readings(
                transactions=result_count, anomalies=alert_count, alerts=alert_count
            )
        )
        return results

    def _score(self, batch: DataFrame, timer: RunTimer) -> DataFrame:
        require_columns(batch, ["transaction_id", "description", "amount"])
        with timer.stage("preprocessing"):
            processed = self.preprocessor(batch)
        with timer.stage("embedding"):
            vectors = materialize(
                embed_text(processed, encoder=self.encoder).select(
                    "transaction_id", EMBEDDING
                )
            )
        with timer.stage("detection"):
            return materialize(
                attach_scores(
                    processed,
                    self.detector(self.index.align(vectors), self.index.points()),
                )
            )
