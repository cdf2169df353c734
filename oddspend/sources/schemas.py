"""DDL schemas for job input files."""

TRANSACTIONS = """
    transaction_id string, customer_id string, merchant_id string, txn_date timestamp_ntz,
    amount double, description string, category string, is_fraud boolean"""

INBOX = """
    arrival_no long, received_at timestamp_ntz, file_name string,
    transaction_id string, customer_id string, merchant_id string, txn_date string,
    amount double, description string, category string, is_fraud boolean"""

INBOX_VECTORS = "arrival_no long, transaction_id string, embedding array<float>"

EVIDENCE = "struct<nearest_neighbors: array<string>, nearest_distances: array<double>, avg_distance: double>"

ALERT_LOG = f"""
    entry_no long, alert_id string, raised_at timestamp_ntz, transaction_id string, customer_id string,
    amount double, merchant string, description string, anomaly_score double, reason string, status string,
    evidence {EVIDENCE}, updated_at timestamp_ntz,
    notes array<struct<noted_at: timestamp_ntz, note: string>>"""

ALERT_UPDATES = "update_id long, alert_id string, status string, note string, updated_at timestamp_ntz"

RUN_METRICS = """
    run_id long, recorded_at timestamp_ntz,
    preprocessing_time double, embedding_time double, detection_time double, total_time double,
    transactions_processed long, anomalies_detected long, alerts_generated long,
    cpu_percent double, memory_percent double, disk_usage_percent double"""

MODEL_REGISTRATIONS = """
    registration_no long, model_id string, model_type string, created_at timestamp_ntz,
    metrics map<string, double>, parameters map<string, string>, artifacts_path string, description string"""

MODEL_VERSIONS = f"{MODEL_REGISTRATIONS}, version_no long, model_version string"
