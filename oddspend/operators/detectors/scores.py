"""Nearest-neighbour, density-based and combined anomaly scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from oddspend.functions.matrices import (
    UNPACK_BATCH_SIZE,
    chunks,
    to_matrix,
    weighted_sums,
)
from oddspend.functions.vectors import EMBEDDING, pack_vector
from oddspend.operators.detectors.dbscan import (
    MIN_CLUSTER_SIZE,
    NOISE,
    RADIUS,
    cluster_vectors,
)
from oddspend.operators.hot_keys import salted_join_lookup, hot_key_threshold
from oddspend.operators.search.distances import distance_between
from oddspend.operators.search.joins import (
    nearest,
    select_keys_and_vectors,
    similarity_of,
)
from oddspend.operators.search.points import VECTOR_KEY, Points, Queries, run_searches
from oddspend.operators.search.selection import HITS
from oddspend.sources.scratch import materialize_and_clean_up, materialize, wide_rows

# Score and flag columns for each detector, in order of precedence for reports and alerts.
DETECTOR_COLUMNS = {
    "combined": ("combined_anomaly_score", "combined_is_anomalous"),
    "similarity": ("anomaly_score", "is_anomalous"),
    "clustering": ("anomaly_score_cluster", "is_anomalous_cluster"),
}


@dataclass(frozen=True)
class DetectorSettings:
    """Configuration for scoring transactions.

    The ``distance`` measure flags rows whose mean distance to their neighbours exceeds the threshold. The
    ``similarity`` measure applies the same formula to mean similarity. It therefore flags typical rows, and exists
    only for comparison with results produced that way at a threshold of 0.95.
    """

    neighbors: int = 10
    anomaly_threshold: float = 0.05
    measure: str = "distance"
    use_clustering: bool = False
    cluster_radius: float = RADIUS
    min_cluster_size: int = MIN_CLUSTER_SIZE
    cluster_threshold: float = 0.95
    probes: int = 10

    def __post_init__(self):
        if self.measure not in ("distance", "similarity"):
            raise ValueError("measure must be 'distance' or 'similarity'")
        if min(self.neighbors, self.min_cluster_size, self.probes) < 1:
            raise ValueError(
                "neighbors, min_cluster_size and probes must be at least 1"
            )
        if min(self.anomaly_threshold, self.cluster_threshold) <= 0:
            raise ValueError("Thresholds must be positive")

    def probes_for(self, points: Points) -> int | None:
        """Return the probe count, or None (exact search) if the points are not partitioned into cells."""
        return None if points.centres is None else self.probes


def detect_anomalies(
    points: Points,
    corpus: Points | None,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Compute neighbour scores if a corpus is given, cluster scores if enabled, and combined scores if both apply."""
    if not settings.use_clustering:
        return (
            points.members.drop(VECTOR_KEY)
            if corpus is None
            else neighbor_scores(points, corpus, settings)
        )
    if corpus is None:
        return cluster_scores(points, settings)
    neighbor_scores_df, cluster_scores_df = run_searches(
        points,
        lambda: materialize_and_clean_up(
            points.vectors.sparkSession,
            lambda: _compute_neighbor_scores(points, corpus, settings),
        ),
        lambda: _materialize_cluster_scores(points, settings),
    )
    return points.spread(
        with_combined_scores(neighbor_scores_df.join(cluster_scores_df, VECTOR_KEY))
    )


def neighbor_scores(
    queries: Queries,
    corpus: Points,
    settings: DetectorSettings = DetectorSettings(),
    evidence: str = "all",
) -> DataFrame:
    """Score each query row by cosine distance to its nearest neighbours in the corpus.

    Neighbour ids and distances dominate the size of the search output. ``evidence`` controls which rows include them:
    ``all``, only the ``flagged`` ones, or ``none``.
    """
    return queries.spread(_compute_neighbor_scores(queries, corpus, settings, evidence))


def score_distances(
    df: DataFrame, distances: Column, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Add the mean, anomaly score and flag computed from each row's array of neighbour distances."""
    distances_df = df.withColumn(
        "nearest_distances", _convert_to_measure(distances, settings)
    )
    return _with_score_and_flag(
        distances_df.withColumn(
            "avg_distance", mean_distance(col("nearest_distances"))
        ),
        settings,
    )


def mean_distance(distances: Column) -> Column:
    """Return the mean to 6 decimal places, or 1 without neighbours. Sums in fixed point to avoid accumulating error."""
    scaled_sum = aggregate(
        distances, lit(0.0), lambda acc, distance: acc + rint(distance * 1e9)
    )
    scaled_mean = F.round(try_divide(scaled_sum, array_size(distances) * 1_000))
    return coalesce(scaled_mean / 1e6, lit(1.0))


def cluster_scores(
    points: Points, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Flag noise points, and score the rest by cosine distance to their cluster centroid.

    Noise points have distance 1, and their ``cluster_size`` is the total number of noise points.
    """
    return points.spread(_materialize_cluster_scores(points, settings))


def with_combined_scores(scored: DataFrame) -> DataFrame:
    """Add the mean of the neighbour and cluster scores, and a flag that is set if either detector flags the row."""
    combined = {
        "combined_anomaly_score": (col("anomaly_score") + col("anomaly_score_cluster"))
        / 2,
        "combined_is_anomalous": col("is_anomalous") | col("is_anomalous_cluster"),
    }
    return scored.withColumns(combined)


def attach_scores(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join scores to transactions, returning one row per transaction with nulls where it is unscored."""
    return transactions.join(scores, "transaction_id", "left")


def preferred_score_and_flag(scored: DataFrame) -> tuple[Column, Column]:
    """Return the score and flag of the highest-precedence detector present, or null and false if there is none."""
    for score, flag in DETECTOR_COLUMNS.values():
        if flag in scored.columns:
            return (
                col(score) if score in scored.columns else lit(None).cast("double")
            ), col(flag)
    return lit(None).cast("double"), lit(False)


def _compute_neighbor_scores(
    queries: Queries, corpus: Points, settings: DetectorSettings, evidence: str = "all"
) -> DataFrame:
    distances = _convert_to_measure(col(HITS)["distance"], settings)
    arrays = {"nearest_neighbors": col(HITS)["id"], "nearest_distances": distances}
    mean = mean_distance(distances)
    evidence_cols = {
        "all": [column.alias(name) for name, column in arrays.items()],
        "flagged": [
            when(mean > settings.anomaly_threshold, column).alias(name)
            for name, column in arrays.items()
        ],
        "none": [],
    }
    if evidence not in evidence_cols:
        raise ValueError(
            f"Unknown evidence {evidence!r}; choose from {', '.join(evidence_cols)}"
        )
    output_cols = [VECTOR_KEY, *evidence_cols[evidence], mean.alias("avg_distance")]
    neighbors = nearest(
        select_keys_and_vectors(queries),
        corpus,
        settings.neighbors,
        probes=settings.probes_for(corpus),
        kept=output_cols,
    )
    return _with_score_and_flag(neighbors, settings)


def _convert_to_measure(distances: Column, settings: DetectorSettings) -> Column:
    return (
        transform(distances, similarity_of)
        if settings.measure == "similarity"
        else distances
    )


def _with_score_and_flag(df: DataFrame, settings: DetectorSettings) -> DataFrame:
    score_cols = {
        "anomaly_score": _capped_ratio("avg_distance", settings.anomaly_threshold),
        "is_anomalous": col("avg_distance") > settings.anomaly_threshold,
    }
    return df.withColumns(score_cols)


def _materialize_cluster_scores(
    points: Points, settings: DetectorSettings
) -> DataFrame:
    with wide_rows(points.vectors.sparkSession):
        return materialize_and_clean_up(
            points.vectors.sparkSession,
            lambda: _compute_cluster_scores(points, settings),
        )


def _compute_cluster_scores(points: Points, settings: DetectorSettings) -> DataFrame:
    clusters = cluster_vectors(
        points,
        settings.cluster_radius,
        settings.min_cluster_size,
        settings.probes_for(points),
    )
    labelled = points.vectors.select(VECTOR_KEY, EMBEDDING).join(clusters, VECTOR_KEY)
    # Rebalance and sort to co-locate each cluster's vectors while still splitting very large clusters across tasks.
    labelled = materialize(
        labelled.hint("rebalance", "cluster_no").sortWithinPartitions("cluster_no")
    )

    is_noise = col("cluster_no") == NOISE
    distance = distance_between(EMBEDDING, "centroid", "cosine")
    hot_values = (
        {}
        if points.distinct <= hot_key_threshold(labelled.sparkSession, points.distinct)
        else None
    )
    distances_df = salted_join_lookup(
        labelled, _compute_centroids(labelled), "cluster_no", hot_values
    ).select(
        VECTOR_KEY,
        "cluster_no",
        "cluster_size",
        when(is_noise, 1.0).otherwise(distance).alias("distance_to_centroid"),
        is_noise.alias("is_anomalous_cluster"),
    )
    score = _capped_ratio("distance_to_centroid", settings.cluster_threshold)
    return distances_df.withColumn("anomaly_score_cluster", score)


def _compute_centroids(labelled: DataFrame) -> DataFrame:
    """Return each cluster's size and weighted vector sum, which has the same direction as the mean vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunks(len(batch), UNPACK_BATCH_SIZE)
        ):
            weights = chunk["weight"].to_numpy()
            labels = chunk["cluster_no"].to_numpy()
            # Prepend 1 to each vector so that the first element of the sum is the cluster size.
            clusters, sums = weighted_sums(
                np.insert(to_matrix(chunk[EMBEDDING]), 0, 1, axis=1), weights, labels
            )
            rows, positions = np.divmod(np.arange(sums.size), sums.shape[1])
            yield pa.record_batch(
                {
                    "cluster_no": clusters[rows],
                    "place": positions,
                    "total": sums.ravel(),
                }
            )

    partial_sums = labelled.select("cluster_no", "weight", EMBEDDING)
    partial_sums = partial_sums.mapInArrow(
        compute_partial_sums, "cluster_no long, place long, total double"
    )
    sums = partial_sums.groupBy("cluster_no", "place").agg(
        F.sum("total").alias("total")
    )
    vector_sums = sums.groupBy("cluster_no").agg(
        sort_array(collect_list(struct("place", "total"))).alias("sums")
    )
    totals = col("sums.total")
    centroid = pack_vector(F.slice(totals, 2, size(totals))).alias("centroid")
    return vector_sums.select(
        "cluster_no", totals[0].cast("long").alias("cluster_size"), centroid
    )


def _capped_ratio(column: str, threshold: float) -> Column:
    return least(lit(1.0), col(column) / threshold)
