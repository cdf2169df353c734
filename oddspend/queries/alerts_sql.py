"""DuckDB reference SQL for :mod:`oddspend.queries.alerts`."""

from oddspend.queries.inputs_sql import (
    HISTORY_CTE,
    NEW_TRANSACTIONS_CTE,
    NEW_VECTORS_CTE,
    POINTS_CTE,
    cosine_distance_sql,
    hashed_texts,
    neighbor_scores_cte,
)
from oddspend.queries.intake_sql import mask_column_sql

_ALERTS_CTE = "alerts AS (FROM alert_log QUALIFY entry_no = min(entry_no) OVER (PARTITION BY alert_id))"

ALERT_CHANGES_CTE = """
changes AS (
    SELECT alert_id, last(status ORDER BY updated_at, update_id) AS status, max(updated_at) AS updated_at,
           count(*) AS update_count, last(note ORDER BY updated_at, update_id) FILTER (note <> '') AS last_note,
           count(*) FILTER (note <> '') AS note_count
    FROM (SELECT DISTINCT * FROM alert_updates) SEMI JOIN alert_log USING (alert_id)
    WHERE status IN ('new', 'investigating', 'resolved', 'false_positive') GROUP BY alert_id)"""

RAISE_ALERTS = f"""
WITH {HISTORY_CTE}, {POINTS_CTE}, {neighbor_scores_cte()}
SELECT 'alert_1736899200_' || id AS alert_id, TIMESTAMP '2025-01-15' AS raised_at, id AS transaction_id,
       if(b.transaction_id IS NULL, 'unknown', customer_id) AS customer_id,
       if(b.transaction_id IS NULL, 0, if(isnan(amount), NULL, amount)) AS amount,
       if(b.transaction_id IS NULL, 'unknown', merchant_id) AS merchant,
       if(b.transaction_id IS NULL, '', description) AS description, anomaly_score,
       if(is_fraud, 'Transaction flagged as potentially fraudulent', 'Anomaly score 1.00 exceeds threshold') AS reason,
       'new' AS status, avg_distance, nearest_neighbors
FROM scores LEFT JOIN booked b ON id = b.transaction_id WHERE is_anomalous"""

COMPACT_ALERTS = f"""
WITH {POINTS_CTE}, {NEW_VECTORS_CTE}, {neighbor_scores_cte("new_vectors")}
SELECT id AS arrival_no, v.transaction_id, TIMESTAMP '2025-01-15' AS raised_at, anomaly_score,
       0::DOUBLE AS confidence, coalesce(description, '') AS description, if(isfinite(amount), amount, 0) AS amount
FROM scores JOIN new_vectors v USING (id) LEFT JOIN txn_inbox i ON id = i.arrival_no WHERE is_anomalous"""

APPLY_ALERT_UPDATES = f"""
WITH {_ALERTS_CTE}, {ALERT_CHANGES_CTE}
SELECT entry_no, l.alert_id, coalesce(c.status, l.status) AS status, coalesce(c.updated_at, l.updated_at) AS updated_at,
       coalesce(len(notes), 0) + coalesce(c.note_count, 0) AS note_count,
       coalesce(c.last_note, notes[-1].note) AS last_note, coalesce(c.update_count, 0) AS update_count
FROM alert_log l LEFT JOIN (SELECT entry_no, changes.* FROM alerts JOIN changes USING (alert_id)) c USING (entry_no)"""

ALERT_NOTES = f"""
WITH {_ALERTS_CTE}
SELECT entry_no, generate_subscripts(notes, 1) AS note_no, unnest(notes, recursive := true) FROM alert_log
UNION ALL
SELECT entry_no, coalesce(len(notes), 0) + row_number() OVER (PARTITION BY entry_no ORDER BY u.updated_at, update_id),
       u.updated_at, note
FROM alerts JOIN (SELECT DISTINCT * FROM alert_updates) u USING (alert_id)
WHERE note <> '' AND u.status IN ('new', 'investigating', 'resolved', 'false_positive')"""

FILTER_ALERTS = """
WITH busiest AS (
    SELECT customer_id FROM alert_log WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT filter_name, entry_no, alert_id, raised_at, customer_id, status, anomaly_score
FROM alert_log, (VALUES ('recent_new', 'new', 30, NULL), ('under_review', 'investigating', 0, NULL),
                        ('busiest_customer', NULL, 90, (FROM busiest))) AS filters(filter_name, wanted, age, customer)
WHERE (wanted IS NULL OR status = wanted) AND (age = 0 OR raised_at >= TIMESTAMP '2025-01-15' - to_days(age))
  AND (coalesce(customer, '') = '' OR customer_id = customer)"""

CAP_DAILY_ALERTS = f"""
WITH {_ALERTS_CTE},
confident AS (
    SELECT *, raised_at::DATE AS alert_day,
           if(isnan(evidence.avg_distance), NULL, evidence.avg_distance) AS avg_distance
    FROM alerts WHERE if(isnan(anomaly_score), NULL, anomaly_score) >= 0.8)
SELECT alert_day,
       row_number() OVER (PARTITION BY alert_day ORDER BY avg_distance DESC NULLS LAST, entry_no)::INTEGER AS priority,
       alert_id, anomaly_score, avg_distance
FROM confident QUALIFY priority <= 1000"""

ALERT_OUTCOMES = f"""
WITH {_ALERTS_CTE}, {ALERT_CHANGES_CTE}
SELECT merchant, count(*) AS alert_count, count(*) FILTER (status IN ('new', 'investigating')) AS open_count,
       count(*) FILTER (status = 'resolved') AS resolved_count,
       count(*) FILTER (status = 'false_positive') AS false_positive_count,
       false_positive_count / nullif(resolved_count + false_positive_count, 0) AS false_positive_share
FROM (SELECT coalesce(merchant, 'unknown') AS merchant, coalesce(c.status, a.status) AS status
      FROM alerts a LEFT JOIN changes c USING (alert_id))
GROUP BY merchant"""

DETECTION_LATENCY = f"""
WITH {HISTORY_CTE},
latencies AS (
    SELECT h.transaction_id, strftime(txn_date, '%Y-%m') AS txn_month,
           min(epoch_us(raised_at) - epoch_us(txn_date)) / 3.6e9 AS waited
    FROM history h LEFT JOIN alert_log l ON l.transaction_id = h.transaction_id AND raised_at >= txn_date
    WHERE is_fraud AND txn_date IS NOT NULL GROUP BY ALL)
SELECT txn_month, count(*) AS fraud_count, count(waited) AS alerted_count, avg(waited) AS mean_hours,
       median(waited) AS median_hours, quantile_cont(waited, 0.95) AS p95_hours
FROM latencies GROUP BY txn_month"""

ALERT_EVIDENCE_DETAILS = f"""
WITH {HISTORY_CTE},
cited AS (
    SELECT entry_no, unnest(evidence.nearest_neighbors) AS neighbor_id,
           generate_subscripts(evidence.nearest_neighbors, 1) AS place
    FROM alert_log)
SELECT entry_no, count(place) AS neighbor_count, count(transaction_id) AS found_count,
       count(*) FILTER (is_fraud) AS fraud_count, avg(amount) AS typical_amount,
       first(description ORDER BY place) FILTER (transaction_id IS NOT NULL) AS nearest_description
FROM (SELECT entry_no FROM alert_log) LEFT JOIN cited USING (entry_no) LEFT JOIN history ON transaction_id = neighbor_id
GROUP BY entry_no"""

MASKED_CASE_EXPORT = f"""
WITH {_ALERTS_CTE},
cases AS (
    SELECT customer_id, count(*) AS open_alerts, count(DISTINCT transaction_id) AS transaction_count,
           min(raised_at) AS first_raised_at, max(anomaly_score) FILTER (isfinite(anomaly_score)) AS max_score
    FROM alerts WHERE status IN ('new', 'investigating') AND customer_id <> 'unknown' GROUP BY customer_id)
SELECT cases.*, {mask_column_sql("credit_card")}, {mask_column_sql("account_number")}
FROM cases LEFT JOIN account_records USING (customer_id)"""

HOLD_LIKELY_FALSE_ALARMS = f"""
WITH {HISTORY_CTE}, {NEW_TRANSACTIONS_CTE}, {_ALERTS_CTE}, {ALERT_CHANGES_CTE},
{hashed_texts("indexed", "history")}, {hashed_texts("batch", "new_transactions")},
{neighbor_scores_cte("batch", "indexed")},
verdicts AS (
    SELECT transaction_id AS id, bool_or(coalesce(c.status, a.status) = 'resolved') AS confirmed
    FROM alerts a LEFT JOIN changes c USING (alert_id)
    WHERE coalesce(c.status, a.status) IN ('resolved', 'false_positive') GROUP BY id),
alike AS (
    SELECT n.id, confirmed FROM (FROM batch JOIN scores USING (id) WHERE is_anomalous) n,
         (FROM indexed JOIN verdicts USING (id)) o
    WHERE round(1 - {cosine_distance_sql("n.vector", "o.vector")}, 6) >= 0.8)
SELECT id AS transaction_id, avg_distance, count(*) FILTER (confirmed) AS confirmed_count,
       count(*) FILTER (NOT confirmed) AS dismissed_count,
       if(dismissed_count > 0 AND confirmed_count = 0, 'held', 'raised') AS decision
FROM scores LEFT JOIN alike USING (id) WHERE is_anomalous GROUP BY id, avg_distance"""
