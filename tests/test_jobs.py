from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from oddspend.operators.embedding import HashingEncoder, ModelEncoder
from oddspend.plans.history import TransactionHistory
from oddspend.plans.profiles import CustomerProfiles
from oddspend.queries import detection, detection_sql, features_sql, intake_sql
from oddspend.queries.inputs import history, table
from oddspend.sources.table import Table
from tests.comparing import assert_same_rows, collect_as_dict, run_sql
from tests.failures import Stopped, fail_before_commit

TEXTS = (
    ["Corner bakery #1", "CORNER BAKERY"] * 6
    + ["fuel stop"] * 10
    + ["gold bars abroad", None]
)
ALERTS = {"T022": "alert_1704067200_T022", "T023": "alert_1704067200_T023"}


def test_resumed_run_counts_match_uninterrupted_run(spark, small_tables):
    scored_pdf = run_sql(detection_sql.END_TO_END_DETECTION, small_tables).to_pandas()
    num_flagged = scored_pdf["is_anomalous"].sum()
    num_prior_alerts = table(spark, small_tables, "alert_log").count()
    *counts, elapsed_seconds = detection.resume_stopped_run(spark, small_tables).first()
    assert (
        counts
        == [len(scored_pdf), num_flagged, num_flagged, num_prior_alerts + num_flagged]
        and elapsed_seconds > 0
    )


def test_history_merge_handles_out_of_order_batches_after_failed_commit(
    spark, folder, awkward_tables
):
    txn_history = TransactionHistory(spark, folder).start_from(
        history(spark, awkward_tables)
    )
    inbox_df = table(spark, awkward_tables, "txn_inbox")
    with fail_before_commit("transactions"), pytest.raises(Stopped):
        txn_history.merge(inbox_df)
    assert txn_history.transactions.count() == history(spark, awkward_tables).count()
    txn_history.merge(inbox_df.filter("arrival_no > 1000")).merge(
        inbox_df.filter("arrival_no < 2000")
    )
    assert_same_rows(
        txn_history.transactions.read(),
        run_sql(intake_sql.MERGE_INBOX_INTO_HISTORY, awkward_tables),
    )
    assert ["id_not_null"] in collect_as_dict(
        txn_history.quarantine.read(), "arrival_no", "failed_rules"
    ).values()


def test_profile_merge_is_idempotent_for_retried_and_replayed_batches(
    spark, folder, awkward_tables
):
    profiles = CustomerProfiles(spark, folder).start_from(
        history(spark, awkward_tables)
    )
    inbox_df = table(spark, awkward_tables, "txn_inbox")
    with fail_before_commit("profiles"), pytest.raises(Stopped):
        profiles.merge(inbox_df, "all")
    profiles.merge(inbox_df, "all").merge(inbox_df, "all").merge(inbox_df, "renamed")
    assert_same_rows(
        profiles.read(), run_sql(features_sql.UPDATE_CUSTOMER_PROFILES, awkward_tables)
    )
