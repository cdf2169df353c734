"""DuckDB reference SQL for :mod:`oddspend.queries.detection`."""

from oddspend.queries.inputs_sql import (
    ENSEMBLE,
    HISTORY_CTE,
    MEAN_DISTANCE,
    NEW_TRANSACTIONS_CTE,
    NEW_VECTORS_CTE,
    POINTS_CTE,
    ZSCORE,
    cluster_verdicts,
    density_clusters_cte,
    hashed_texts,
    neighbor_scores_cte,
    profiles_cte,
)

END_TO_END_DETECTION = f"""
WITH {HISTORY_CTE}, {hashed_texts("points", "history")}, {neighbor_scores_cte()}
SELECT id AS transaction_id, avg_distance, anomaly_score, is_anomalous,
       CASE WHEN is_anomalous THEN 'alert_1736899200_' || id END AS alert_id
FROM scores"""

REFRESH_DETECTION = f"""
WITH {HISTORY_CTE}, {NEW_TRANSACTIONS_CTE},
together AS (
    SELECT transaction_id, description FROM history
    UNION ALL SELECT transaction_id, description FROM new_transactions ANTI JOIN history USING (transaction_id)),
first_run AS (WITH {hashed_texts("points", "history")}, {neighbor_scores_cte()} FROM scores),
second_run AS (WITH {hashed_texts("points", "together")}, {neighbor_scores_cte()} FROM scores)
SELECT id AS transaction_id, f.avg_distance AS previous_distance, s.avg_distance, s.anomaly_score, s.is_anomalous,
       CASE WHEN f.id IS NULL THEN 'new' WHEN f.is_anomalous > s.is_anomalous THEN 'cleared' ELSE 'kept' END AS change,
       CASE WHEN f.is_anomalous THEN 'alert_1736899200_' WHEN s.is_anomalous THEN 'alert_1736985600_' END || id
           AS alert_id
FROM second_run s LEFT JOIN first_run f USING (id)"""

DETECT_FROM_SAVED_INDEX = f"""
WITH {HISTORY_CTE}, {POINTS_CTE}, {neighbor_scores_cte()}
SELECT transaction_id, customer_id, description, avg_distance, anomaly_score, is_anomalous
FROM history LEFT JOIN scores ON id = transaction_id"""

SCORE_NEW_BATCH = f"""
WITH RECURSIVE {HISTORY_CTE}, {NEW_TRANSACTIONS_CTE}, {profiles_cte("new_transactions")},
{hashed_texts("indexed", "history")}, {hashed_texts("batch", "new_transactions")},
{neighbor_scores_cte("batch", "indexed")}, {cluster_verdicts("batch")}, {ENSEMBLE},
zscores AS (SELECT transaction_id, {ZSCORE} AS z FROM new_transactions LEFT JOIN profiles USING (customer_id))
SELECT transaction_id, coalesce(z, median(z) OVER ()) AS amount_zscore, ensemble.* EXCLUDE (transaction_id)
FROM zscores JOIN ensemble USING (transaction_id)"""

SCORE_NEW_VECTORS = f"""
WITH {POINTS_CTE}, {NEW_VECTORS_CTE}, {neighbor_scores_cte("new_vectors")}
SELECT id AS arrival_no, transaction_id, nearest_neighbors,
       round(round(nearest_distance * 1e9) / 1000) / 1e6 AS nearest_distance, avg_distance, anomaly_score, is_anomalous
FROM new_vectors JOIN scores USING (id)"""

NEIGHBOR_SCORES_SIMILARITY_RULE = f"""
WITH {POINTS_CTE}, {neighbor_scores_cte()}
SELECT id AS transaction_id, {MEAN_DISTANCE} AS avg_similarity, least(1, avg_similarity / 0.95) AS anomaly_score,
       avg_similarity > 0.95 AS is_anomalous
FROM (SELECT id, 1 - distance AS distance FROM neighbors) GROUP BY id"""

ANOMALY_REPORT = f"""
WITH {POINTS_CTE}, {neighbor_scores_cte()}
SELECT count(*) AS total_transactions, count(*) FILTER (is_anomalous) AS anomaly_count,
       coalesce(avg(is_anomalous::INTEGER), 0) AS anomaly_rate, avg(anomaly_score) AS score_mean,
       median(anomaly_score) AS score_median, stddev_samp(anomaly_score) AS score_std,
       min(anomaly_score) AS score_min, max(anomaly_score) AS score_max,
       0.05::DOUBLE AS anomaly_threshold, 5 AS min_cluster_size, false AS use_clustering
FROM scores"""

DBSCAN_CLUSTERS = f"""
WITH RECURSIVE {POINTS_CTE}, {density_clusters_cte()}
SELECT id AS transaction_id, neighbor_count, point_kind, cluster_no FROM clusters"""

DBSCAN_RADIUS_SWEEP = f"""
WITH RECURSIVE {POINTS_CTE}, {density_clusters_cte(radii="[0.1, 0.2, 0.3, 0.4]")}
SELECT round(radius * 10)::INTEGER AS radius_tenths, count(DISTINCT nullif(cluster_no, -1)) AS cluster_count,
       count(*) FILTER (point_kind = 'core') AS core_count, count(*) FILTER (point_kind = 'border') AS border_count,
       count(*) FILTER (point_kind = 'noise') AS noise_count
FROM radii LEFT JOIN clusters USING (radius) GROUP BY radius"""

CLUSTER_PROFILE = f"""
WITH RECURSIVE {HISTORY_CTE}, {POINTS_CTE}, {density_clusters_cte()},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_no, category) AS alike
    FROM clusters LEFT JOIN history ON id = transaction_id)
SELECT cluster_no, count(*) AS point_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT merchant_id) AS merchant_count, count(*) FILTER (is_fraud) AS fraud_count,
       first(category ORDER BY alike DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM members GROUP BY cluster_no"""

CLUSTER_SCORES = f"""
WITH RECURSIVE {POINTS_CTE}, {cluster_verdicts()}
SELECT * RENAME (id AS transaction_id) FROM cluster_verdicts"""

ENSEMBLE_SCORES = f"""
WITH RECURSIVE {POINTS_CTE}, {neighbor_scores_cte()}, {cluster_verdicts()}, {ENSEMBLE}
SELECT * FROM ensemble"""

LOCAL_OUTLIER_FACTOR = f"""
WITH {POINTS_CTE},
pairs AS (SELECT a.id, b.id AS other, list_distance(a.vector, b.vector) AS distance FROM points a, points b),
neighbors AS (
    FROM pairs WHERE id <> other
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance, 9), other) <= 20),
reaches AS (SELECT id, max(distance) AS k_distance FROM neighbors GROUP BY id),
densities AS (
    SELECT n.id, 1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density
    FROM neighbors n JOIN reaches r ON r.id = other GROUP BY n.id),
factors AS (
    SELECT n.id, avg(theirs.density) / min(own.density) AS outlier_factor
    FROM neighbors n JOIN densities theirs ON theirs.id = other JOIN densities own ON own.id = n.id GROUP BY n.id)
SELECT id AS transaction_id, k_distance, outlier_factor,
       coalesce(outlier_factor > quantile_cont(outlier_factor, 0.99) OVER () * (1 + 1e-9), false) AS is_anomalous
FROM points LEFT JOIN reaches USING (id) LEFT JOIN factors USING (id)"""
