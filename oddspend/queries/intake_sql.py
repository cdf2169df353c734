"""DuckDB SQL equivalents of the queries in :mod:`oddspend.queries.intake`."""

from oddspend.queries.inputs_sql import HISTORY_CTE, PARSED_TXN_DATE, RULE_CHECKS_CTE


def mask_column_sql(column: str) -> str:
    return f"""CASE WHEN length({column}) > 4 THEN repeat('*', length({column}) - 4) || {column}[-4:]
        ELSE repeat('*', length({column})) END AS {column}"""


EXPORT_CSV = """
SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
       nullif(merchant_id, '') AS merchant_id, txn_date, if(isnan(amount), NULL, amount) AS amount,
       nullif(description, '') AS description, nullif(category, '') AS category, is_fraud
FROM txn_history"""

MERGE_INBOX_INTO_HISTORY = f"""
WITH {HISTORY_CTE}, {RULE_CHECKS_CTE},
winners AS (
    SELECT transaction_id, customer_id, merchant_id, {PARSED_TXN_DATE} AS txn_date, amount, description, category, is_fraud,
           CASE WHEN transaction_id IN (SELECT transaction_id FROM booked) THEN 'updated' ELSE 'inserted' END AS change,
           arrival_no
    FROM txn_inbox WHERE arrival_no NOT IN (SELECT arrival_no FROM rule_checks WHERE fails AND rule <> 'id_unique')
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY transaction_id))
SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount)
FROM (FROM winners UNION ALL SELECT *, 'kept', NULL FROM booked ANTI JOIN winners USING (transaction_id))"""

VALIDATE_DEFAULT_RULES = f"""
WITH {RULE_CHECKS_CTE}
SELECT arrival_no, rule, checked AS text_value, CASE WHEN rule = 'amount_range' THEN amount END AS amount_value
FROM rule_checks WHERE fails"""

VALIDATION_BY_FILE = f"""
WITH {RULE_CHECKS_CTE}
SELECT file_name, rule, count(*) AS row_count, count(*) FILTER (fails) AS failure_count,
       failure_count / row_count AS failure_rate
FROM rule_checks GROUP BY file_name, rule"""

MASK_SENSITIVE_COLUMNS = f"""
SELECT customer_id, {mask_column_sql("credit_card")}, {mask_column_sql("ssn")}, {mask_column_sql("password")}, {mask_column_sql("account_number")},
       {mask_column_sql("api_key")}
FROM account_records"""
