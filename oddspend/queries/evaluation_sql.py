"""DuckDB reference SQL for :mod:`oddspend.queries.evaluation`."""

from oddspend.queries.inputs_sql import (
    ENSEMBLE,
    HISTORY_CTE,
    MEAN_DISTANCE,
    POINTS_CTE,
    ZSCORE,
    cluster_verdicts,
    cosine_distance_sql,
    hashed_texts,
    neighbor_scores_cte,
    profiles_cte,
)


def _ratio_sql(numerator_filter: str, denominator_filter: str) -> str:
    return f"coalesce(count(*) FILTER ({numerator_filter}) / nullif(count(*) FILTER ({denominator_filter}), 0), 0)"


def _curve_ctes(group_expr: str) -> str:
    return f"""
steps AS (
    SELECT {group_expr} AS grp, score, count(*) FILTER (is_fraud) AS fraud, count(*) FILTER (NOT is_fraud) AS other
    FROM scored WHERE is_fraud IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT *, row_number() OVER down AS step_no, (sum(fraud) OVER down)::BIGINT AS true_positives,
           (sum(other) OVER down)::BIGINT AS false_positives,
           true_positives / (true_positives + false_positives) AS precision,
           coalesce(true_positives / nullif(sum(fraud) OVER (PARTITION BY grp), 0), 0) AS recall,
           coalesce(false_positives / nullif(sum(other) OVER (PARTITION BY grp), 0), 0) AS false_positive_rate
    FROM steps WINDOW down AS (PARTITION BY grp ORDER BY score DESC)),
curve AS (
    SELECT *, (recall - lag(recall, 1, 0) OVER down) * (precision + lag(precision, 1, 1) OVER down) / 2 AS pr_area,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER down)
               * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc_area
    FROM totals WINDOW down AS (PARTITION BY grp ORDER BY score DESC))"""


_SCORED_CTE = f"""{HISTORY_CTE}, {profiles_cte("history")},
scored AS (SELECT *, abs({ZSCORE}) AS score FROM history JOIN profiles USING (customer_id) WHERE score IS NOT NULL)"""

_PRECISION = _ratio_sql("flag AND is_fraud", "flag AND is_fraud IS NOT NULL")
_RECALL = _ratio_sql("flag AND is_fraud", "is_fraud")
_F1_SCORE = (
    f"coalesce(2 * {_PRECISION} * {_RECALL} / nullif({_PRECISION} + {_RECALL}, 0), 0)"
)

_VERSIONS_CTE = """
versions AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY created_at, registration_no) AS version_no,
           'v' || version_no AS model_version
    FROM model_registrations)"""

_SCORE_STATS_SQL = """
SELECT count(*) AS score_count, avg(score) AS mean, median(score) AS median, stddev_pop(score) AS std,
       min(score) AS min_score, max(score) AS max_score, quantile_cont(score, 0.9) AS p90,
       quantile_cont(score, 0.95) AS p95, quantile_cont(score, 0.99) AS p99
FROM scored"""

SCORE_DISTRIBUTION = f"WITH {_SCORED_CTE} {_SCORE_STATS_SQL}"

NEIGHBOR_DISTANCE_DISTRIBUTION = f"""
WITH {POINTS_CTE}, {neighbor_scores_cte()}, scored AS (SELECT avg_distance AS score FROM scores) {_SCORE_STATS_SQL}"""

SCORE_HISTOGRAM = f"""
WITH {_SCORED_CTE},
span AS (
    SELECT CASE WHEN min(score) = max(score) THEN 0.5 ELSE 0 END AS margin, min(score) - margin AS low,
           max(score) + margin AS high, CASE WHEN margin = 0 THEN stddev_samp(score) * pow(count(*), -0.2) END AS h
    FROM scored),
bins AS (
    SELECT n::INTEGER AS bin_no, low + n * ((high - low) / 50) AS bin_low,
           low + (n + 1) * ((high - low) / 50) AS bin_high, h
    FROM span, range(50) AS numbers(n))
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
FROM (SELECT bin_no, bin_low, bin_high,
             count(*) FILTER (score >= bin_low AND (score < bin_high OR bin_no = 49)) AS score_count,
             avg(exp(-pow(((bin_low + bin_high) / 2 - score) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
      FROM bins, scored GROUP BY ALL)"""

PR_CURVE = f"""
WITH {_SCORED_CTE}, {_curve_ctes("'all'")}
SELECT step_no, score AS threshold, true_positives, false_positives, precision, recall, false_positive_rate,
       sum(pr_area) OVER (ORDER BY step_no) AS area_so_far
FROM curve"""

RANKING_QUALITY_BY_CATEGORY = f"""
WITH {_SCORED_CTE}, {_curve_ctes("coalesce(category, '(none)')")}
SELECT grp AS category, sum(fraud + other)::BIGINT AS txn_count, sum(fraud)::BIGINT AS fraud_count,
       CASE WHEN fraud_count BETWEEN 1 AND txn_count - 1 THEN sum(roc_area) END AS roc_auc,
       CASE WHEN fraud_count BETWEEN 1 AND txn_count - 1 THEN sum(pr_area) END AS pr_auc
FROM curve GROUP BY grp"""

DETECTION_METRICS = f"""
WITH RECURSIVE {HISTORY_CTE}, {POINTS_CTE}, {neighbor_scores_cte()}, {cluster_verdicts()}, {ENSEMBLE},
flags AS (
    SELECT is_fraud, unnest(['similarity', 'clustering', 'combined']) AS method,
           unnest([is_anomalous, is_anomalous_cluster, combined_is_anomalous]) AS flag
    FROM ensemble LEFT JOIN history USING (transaction_id)),
measured AS (
    SELECT method, [count(*) FILTER (flag), {_ratio_sql("flag", "flag IS NOT NULL")}] || CASE WHEN count(is_fraud) > 0
           THEN [{_PRECISION}, {_RECALL}, {_F1_SCORE}, {_ratio_sql("flag AND NOT is_fraud", "NOT is_fraud")}]
           ELSE [] END AS measures
    FROM (VALUES ('similarity'), ('clustering'), ('combined')) AS methods(method) LEFT JOIN flags USING (method)
    GROUP BY method)
SELECT method,
       unnest(['num_anomalies', 'detection_rate', 'precision', 'recall', 'f1_score', 'false_positive_rate']) AS metric,
       unnest(measures) AS metric_value
FROM measured"""

BEST_THRESHOLD = f"""
WITH {HISTORY_CTE}, {POINTS_CTE}, {neighbor_scores_cte()},
labelled AS (SELECT avg_distance, is_fraud FROM scores JOIN history ON id = transaction_id WHERE is_fraud IS NOT NULL),
trials AS (
    SELECT threshold, avg_distance > threshold AS flag, is_fraud
    FROM labelled, (SELECT DISTINCT avg_distance AS threshold FROM labelled))
SELECT threshold, count(*) FILTER (flag) AS flagged_count, {_PRECISION} AS precision, {_RECALL} AS recall,
       {_F1_SCORE} AS f1_score
FROM trials GROUP BY threshold ORDER BY round(f1_score, 12) DESC, threshold DESC LIMIT 1"""

NEIGHBOR_COUNT_SWEEP = f"""
WITH {HISTORY_CTE}, {POINTS_CTE}, {neighbor_scores_cte(k=100)},
settings AS (SELECT unnest([5, 10, 20, 50, 100]) AS k),
means AS (
    SELECT k, id, {MEAN_DISTANCE} AS average, average > 0.05 AS flag
    FROM neighbors JOIN settings ON neighbor_rank <= k GROUP BY k, id)
SELECT k, avg(average) AS mean_distance, count(*) FILTER (flag) AS flagged_count, {_PRECISION} AS precision,
       {_RECALL} AS recall
FROM settings LEFT JOIN means USING (k) LEFT JOIN history ON id = transaction_id GROUP BY k"""

REGISTER_MODEL_VERSIONS = f"""
WITH {_VERSIONS_CTE}
SELECT registration_no, model_id, model_version, version_no = count(*) OVER (PARTITION BY model_id) AS is_latest,
       if(isnan(metrics['f1_score']), NULL, metrics['f1_score']) AS f1_score
FROM versions"""

BEST_MODEL_VERSION = f"""
WITH {_VERSIONS_CTE}
SELECT model_id, metric, model_version, registration_no,
       if(isnan(metrics[metric]), NULL, metrics[metric]) AS metric_value
FROM versions, (VALUES ('f1_score', -1), ('pr_auc', -1), ('execution_time', 1)) AS wanted(metric, direction)
QUALIFY row_number() OVER (PARTITION BY model_id, metric ORDER BY metric_value * direction NULLS LAST, version_no) = 1
"""

RUN_METRICS_SUMMARY = """
WITH runs AS (SELECT COLUMNS(* EXCLUDE (run_id, recorded_at))::DOUBLE FROM (SELECT DISTINCT * FROM run_metrics)),
measures AS (
    SELECT metric, CASE WHEN isfinite(reading) THEN reading END AS x,
           metric IN ('transactions_processed', 'anomalies_detected', 'alerts_generated') AS is_count
    FROM runs UNPIVOT INCLUDE NULLS (reading FOR metric IN (COLUMNS(*))))
SELECT metric, count(x) AS value_count, avg(x) AS mean, stddev_pop(x) FILTER (NOT is_count) AS std,
       min(x) FILTER (NOT is_count) AS min_value, max(x) FILTER (NOT is_count) AS max_value,
       (sum(x) FILTER (is_count))::BIGINT AS total
FROM measures GROUP BY metric"""

BACKTEST_BY_MONTH = f"""
WITH {HISTORY_CTE}, {hashed_texts("hashed", "history")},
dated AS (
    SELECT id, vector, strftime(txn_date, '%Y-%m') AS txn_month, is_fraud
    FROM hashed JOIN history ON id = transaction_id WHERE txn_date IS NOT NULL),
piles AS (
    SELECT vector, min(id) AS name, list(DISTINCT txn_month) AS months,
           list(txn_month ORDER BY txn_month)[:10] AS oldest
    FROM dated GROUP BY vector),
gaps AS (
    SELECT a.name, a.months, o.oldest, {cosine_distance_sql("a.vector", "o.vector")} AS distance FROM piles a, piles o),
nearest AS (
    SELECT name, txn_month, unnest(min(distance, 10)) AS distance
    FROM (SELECT *, unnest(oldest) AS seen FROM (SELECT name, unnest(months) AS txn_month, oldest, distance FROM gaps))
    WHERE seen < txn_month GROUP BY name, txn_month),
flags AS (SELECT name, txn_month, {MEAN_DISTANCE} > 0.05 AS is_far FROM nearest GROUP BY ALL),
judged AS (
    SELECT txn_month, is_fraud, coalesce(is_far, true) AS flagged
    FROM dated JOIN piles USING (vector) LEFT JOIN flags USING (name, txn_month)),
months AS (
    SELECT txn_month, count(*) AS txn_count, count(*) FILTER (flagged) AS flagged_count,
           if(count(is_fraud) > 0, {_ratio_sql("flagged AND is_fraud", "flagged AND is_fraud IS NOT NULL")}, NULL) AS p,
           if(count(is_fraud) > 0, {_ratio_sql("flagged AND is_fraud", "is_fraud")}, NULL) AS r,
           if(count(is_fraud) > 0, {_ratio_sql("flagged AND NOT is_fraud", "NOT is_fraud")}, NULL) AS false_positive_rate
    FROM judged GROUP BY txn_month)
SELECT txn_month, (sum(txn_count) OVER (ORDER BY txn_month) - txn_count)::BIGINT AS index_size, txn_count,
       flagged_count, p AS precision, r AS recall, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1_score,
       false_positive_rate
FROM months"""
