"""Batch DuckDB SQL equivalents of the final results of :mod:`oddspend.queries.streams`."""

from oddspend.queries.alerts_sql import ALERT_CHANGES_CTE
from oddspend.queries.inputs_sql import (
    HISTORY_CTE,
    MEAN_DISTANCE,
    NEW_VECTORS_CTE,
    PARSED_TXN_DATE,
    POINTS_CTE,
    RULE_CHECKS_CTE,
    ZSCORE,
    admissions_cte,
    cosine_distance_sql,
    hashed_texts,
    neighbor_scores_cte,
    profiles_cte,
)

_ARRIVALS = f"""
first_arrivals AS (
    FROM txn_inbox QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, arrival_no) = 1),
counted AS (
    SELECT * REPLACE ({PARSED_TXN_DATE} AS txn_date, CASE WHEN isfinite(amount) THEN amount END AS amount)
    FROM first_arrivals WHERE transaction_id IS NOT NULL),
timely AS (FROM counted WHERE txn_date BETWEEN received_at - INTERVAL 24 HOURS AND received_at)"""

STREAM_SCORE_AND_ALERT = f"""
WITH {HISTORY_CTE}, {_ARRIVALS}, {hashed_texts("indexed", "history")}, {hashed_texts("arriving", "counted")},
{neighbor_scores_cte("arriving", "indexed")}
SELECT 'alert_' || floor(epoch(received_at))::BIGINT || '_' || id AS alert_id, transaction_id,
       received_at AS raised_at, customer_id, avg_distance, 'new' AS status
FROM scores JOIN counted ON id = transaction_id WHERE is_anomalous"""

STREAM_VALIDATE = f"""
WITH {_ARRIVALS}, {RULE_CHECKS_CTE},
failures AS (
    SELECT arrival_no, string_agg(rule, ',' ORDER BY place) AS failed FROM rule_checks
    WHERE if(rule = 'id_unique', arrival_no NOT IN (SELECT arrival_no FROM first_arrivals), fails) GROUP BY arrival_no)
SELECT arrival_no, if(failed IS NULL, 'accepted', 'quarantined') AS route, coalesce(failed, '') AS failed_rules
FROM txn_inbox LEFT JOIN failures USING (arrival_no)"""

STREAM_VELOCITY_LIMIT = f"""
WITH RECURSIVE {_ARRIVALS}, {admissions_cte("timely")}
SELECT transaction_id, customer_id,
       CASE admitted WHEN true THEN 'admitted' WHEN false THEN 'rejected' ELSE 'untimely' END AS decision
FROM counted LEFT JOIN admissions USING (transaction_id, customer_id) WHERE customer_id IS NOT NULL"""

STREAM_FEATURES = f"""
WITH {HISTORY_CTE}, {profiles_cte("history")}, {_ARRIVALS}
SELECT transaction_id, customer_id, txn_date,
       lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date, transaction_id) AS prev_tx_time,
       (epoch_us(txn_date) - epoch_us(prev_tx_time)) / 3.6e9 AS time_since_prev_tx, {ZSCORE} AS amount_zscore
FROM timely LEFT JOIN profiles USING (customer_id) WHERE customer_id IS NOT NULL"""

STREAM_HOURLY_MONITOR = f"""
WITH {_ARRIVALS}
SELECT date_trunc('hour', txn_date) AS hour_start, coalesce(category, '(none)') AS category, count(*) AS txn_count,
       count(*) FILTER (is_fraud) AS fraud_count, round(coalesce(sum(amount), 0), 2) AS total_amount,
       max(amount) AS max_amount
FROM timely GROUP BY 1, 2"""

STREAM_ALERT_STATUS = f"""
WITH {ALERT_CHANGES_CTE}
SELECT alert_id, status, updated_at, update_count, last_note FROM changes"""

STREAM_SCORE_AND_INDEX = f"""
WITH {POINTS_CTE}, {NEW_VECTORS_CTE},
seen AS (SELECT NULL AS arrived, vector FROM points UNION ALL SELECT id, vector FROM new_vectors),
neighbors AS (
    SELECT id, {cosine_distance_sql("q.vector", "s.vector")} AS distance
    FROM new_vectors q JOIN seen s ON arrived IS NULL OR arrived < id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance) <= 10)
SELECT id AS arrival_no, coalesce({MEAN_DISTANCE}, 1) AS avg_distance,
       least(1, avg_distance / 0.05) AS anomaly_score, avg_distance > 0.05 AS is_anomalous
FROM new_vectors LEFT JOIN neighbors USING (id) GROUP BY id"""

STREAM_ALERT_CAP = """
WITH screened AS (
    SELECT entry_no, raised_at, raised_at::DATE AS alert_day,
           CASE WHEN row_number() OVER (PARTITION BY alert_id ORDER BY raised_at, entry_no) > 1 THEN 'repeat'
                WHEN NOT coalesce(if(isnan(anomaly_score), NULL, anomaly_score) >= 0.8, false) THEN 'low_confidence'
           END AS refusal
    FROM alert_log),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY alert_day, refusal ORDER BY raised_at, entry_no)::INTEGER AS turn
    FROM screened)
SELECT entry_no, alert_day, coalesce(refusal, if(turn > 1000, 'over_cap', 'passed')) AS decision,
       CASE WHEN decision = 'passed' THEN turn END AS pass_no
FROM queued"""
