"""DuckDB SQL equivalents of the queries in :mod:`oddspend.queries.features`."""

from oddspend.queries.inputs_sql import (
    HISTORY_CTE,
    NEW_TRANSACTIONS_CTE,
    STOP_WORDS_SUBQUERY,
    ZSCORE,
    admissions_cte,
    profiles_cte,
    tokenize_sql,
)


def _cleaned_description_sql(token_chars: str) -> str:
    return f"coalesce(array_to_string({tokenize_sql('description', token_chars)}, ' '), '')"


def _impute_median_sql(column: str, table: str) -> str:
    return f"coalesce({column}, (SELECT median({column}::DOUBLE) FROM {table})) AS {column}"


def _impute_mode_sql(column: str) -> str:
    mode_sql = f"SELECT {column} FROM history WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_sql})) AS {column}"


_FEATURES_CTE = f"""{HISTORY_CTE}, {profiles_cte("history")},
features AS (
    SELECT history.*, (isodow(txn_date) - 1)::INTEGER AS day_of_week, hour(txn_date)::INTEGER AS hour,
           (isodow(txn_date) >= 6)::INTEGER AS is_weekend,
           CASE WHEN customer_id IS NOT NULL THEN lag(txn_date) OVER (
               PARTITION BY customer_id, txn_date IS NULL ORDER BY txn_date, transaction_id) END AS prev_tx_time,
           (epoch_us(txn_date) - epoch_us(prev_tx_time)) / 3.6e9 AS time_since_prev_tx,
           mean AS customer_avg_amount, deviation AS customer_std_amount, {ZSCORE} AS amount_zscore,
           CASE WHEN customer_id IS NOT NULL AND merchant_id IS NOT NULL
                THEN count(*) OVER (PARTITION BY customer_id, merchant_id) END AS merchant_frequency
    FROM history LEFT JOIN profiles USING (customer_id))"""

CLEAN_DESCRIPTIONS = f"""
WITH {HISTORY_CTE}
SELECT transaction_id, {_cleaned_description_sql("a-z")} AS cleaned_description, {_cleaned_description_sql("a-z0-9")} AS cleaned_with_digits
FROM history, {STOP_WORDS_SUBQUERY}"""

TEMPORAL_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT transaction_id, day_of_week, hour, is_weekend, prev_tx_time, time_since_prev_tx FROM features"""

CUSTOMER_AMOUNT_ZSCORE = f"""
WITH {_FEATURES_CTE}
SELECT transaction_id, customer_avg_amount, customer_std_amount, amount_zscore FROM features"""

MERCHANT_FREQUENCY = f"""
WITH {_FEATURES_CTE}
SELECT transaction_id, customer_id, merchant_id, merchant_frequency FROM features"""

IMPUTE_MISSING_VALUES = f"""
WITH {HISTORY_CTE},
filled AS (
    SELECT transaction_id, {_impute_mode_sql("customer_id")}, {_impute_mode_sql("merchant_id")}, {_impute_median_sql("amount", "history")},
           {_impute_mode_sql("description")}, {_impute_mode_sql("category")}
    FROM history)
SELECT f.*, (list_count([f.customer_id, f.merchant_id, f.amount::VARCHAR, f.description, f.category])
           - list_count([h.customer_id, h.merchant_id, h.amount::VARCHAR, h.description, h.category])
       )::INTEGER AS filled_count
FROM filled f JOIN history h USING (transaction_id)"""

AMOUNT_BINS = f"""
WITH {HISTORY_CTE},
sorted AS (SELECT list(amount ORDER BY amount) AS amounts FROM history WHERE amount IS NOT NULL),
deciles AS (SELECT list_transform(range(1, 10), lambda j: amounts[(j * len(amounts) + 9) // 10]) AS cuts FROM sorted)
SELECT transaction_id,
       CASE WHEN amount IS NOT NULL THEN len(list_filter(cuts, lambda cut: cut < amount))::INTEGER END AS amount_bin
FROM history, deciles"""

PREPROCESS_TRANSACTIONS = f"""
WITH {_FEATURES_CTE}
SELECT transaction_id, {_impute_mode_sql("customer_id")}, {_impute_mode_sql("merchant_id")}, txn_date,
       {_impute_median_sql("amount", "features")}, {_impute_mode_sql("description")}, {_impute_mode_sql("category")}, is_fraud,
       {_cleaned_description_sql("a-z")} AS cleaned_description, {_impute_median_sql("day_of_week", "features")},
       {_impute_median_sql("hour", "features")}, {_impute_median_sql("is_weekend", "features")}, prev_tx_time,
       {_impute_median_sql("time_since_prev_tx", "features")}, {_impute_median_sql("customer_avg_amount", "features")},
       {_impute_median_sql("customer_std_amount", "features")}, {_impute_median_sql("amount_zscore", "features")},
       {_impute_median_sql("merchant_frequency", "features")}
FROM features, {STOP_WORDS_SUBQUERY}"""

AMOUNT_OUTLIERS = f"""
WITH {HISTORY_CTE}, {NEW_TRANSACTIONS_CTE}, {profiles_cte("history")}
SELECT transaction_id, {ZSCORE} AS amount_zscore, coalesce(amount_zscore >= 5, false) AS is_large,
       coalesce(amount BETWEEN 0.01 AND 1, false) AS is_tiny,
       n.customer_id IS NOT NULL AND n.merchant_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM history h WHERE h.customer_id = n.customer_id AND h.merchant_id = n.merchant_id
       ) AS is_new_merchant
FROM new_transactions n LEFT JOIN profiles USING (customer_id)"""

UPDATE_CUSTOMER_PROFILES = f"""
WITH {HISTORY_CTE}, {NEW_TRANSACTIONS_CTE},
counted AS (
    SELECT customer_id, merchant_id, amount, false AS is_new FROM history
    UNION ALL
    SELECT customer_id, merchant_id, amount, true FROM new_transactions ANTI JOIN history USING (transaction_id)),
{profiles_cte("counted")}
SELECT customer_id, count(*) AS txn_count, count(*) FILTER (is_new) AS new_txn_count,
       count(DISTINCT merchant_id) AS merchant_count, min(mean) AS avg_amount, min(deviation) AS std_amount
FROM counted JOIN profiles USING (customer_id) GROUP BY customer_id"""

FRAUD_BY_WEEKDAY_HOUR = f"""
WITH {_FEATURES_CTE}
SELECT day_of_week, hour, count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
       avg(is_fraud::INTEGER) AS fraud_rate, median(time_since_prev_tx) AS median_gap_hours
FROM features WHERE txn_date IS NOT NULL GROUP BY ALL"""

CATEGORY_SEQUENCES = f"""
WITH {HISTORY_CTE},
runs AS (
    SELECT customer_id, is_fraud, lag(category, 2) OVER payments AS first_category,
           lag(category) OVER payments AS second_category, category AS third_category
    FROM history WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND category IS NOT NULL
    WINDOW payments AS (PARTITION BY customer_id ORDER BY txn_date, transaction_id))
SELECT first_category, second_category, third_category, count(*) AS occurrence_count,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (is_fraud) AS fraud_count
FROM runs WHERE first_category IS NOT NULL GROUP BY ALL"""

VELOCITY_LIMIT = f"""
WITH RECURSIVE {HISTORY_CTE}, {admissions_cte("history")}
SELECT transaction_id, customer_id, admitted, remaining FROM admissions"""

REMAINING_QUOTA = f"""
WITH RECURSIVE {HISTORY_CTE}, {admissions_cte("history")},
checks AS (SELECT *, date_trunc('hour', txn_date) + to_hours(unnest([0, 1])) AS checked_at FROM admissions)
SELECT customer_id, checked_at, count(*) FILTER (admitted) AS admitted_count,
       count(*) FILTER (NOT admitted) AS rejected_count, greatest(0, 100 - admitted_count)::INTEGER AS remaining
FROM checks WHERE txn_date BETWEEN checked_at - INTERVAL 1 HOUR AND checked_at GROUP BY customer_id, checked_at"""
