from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from oddspend.operators import synthesis
from oddspend.queries import features
from oddspend.sources import schemas
from oddspend.sources.table import Table
from tests.building import START, make_df
from tests.comparing import collect_as_dict


@pytest.fixture(scope="module")
def booked(medium_tables) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_tables}/txn_history.parquet")


def test_history_sample_preserves_customer_distribution(spark, medium_tables, booked):
    sample = features.sample_rows(spark, medium_tables).toPandas()
    shares = [
        pdf["customer_id"].value_counts(normalize=True) for pdf in (sample, booked)
    ]
    assert (
        sample["transaction_id"].nunique() == 1_000
        and shares[0].sub(shares[1], fill_value=0).abs().max() < 0.06
    )


def test_injected_fraud_is_consistent_with_history(
    spark, folder, medium_tables, booked
):
    cases = features.inject_fraud(spark, medium_tables, folder).toPandas()
    deduplicated = booked.drop_duplicates()
    assert (
        len(set(cases["transaction_id"]) - set(deduplicated["transaction_id"]))
        == len(cases)
        == len(deduplicated) // 100
    )
    assert Table(spark, f"{folder}/with_fraud").count() == len(booked) + len(cases)
    assert (
        cases["is_fraud"].all()
        and cases.merge(deduplicated, on=["customer_id", "merchant_id"]).empty
    )

    start, end = deduplicated["txn_date"].agg(["min", "max"])
    assert cases["txn_date"].between(end - 0.3 * (end - start), end).all()
    profiles = (
        deduplicated[np.isfinite(deduplicated["amount"])]
        .groupby("customer_id")["amount"]
        .agg(["mean", "std"])
    )
    cases, is_micro_payment = cases.join(profiles, "customer_id"), cases[
        "amount"
    ].between(0.01, 1)
    assert (
        is_micro_payment
        | cases.eval("mean + 5 * std - 0.01 <= amount <= mean + 15 * std + 0.01")
    ).all()
    assert is_micro_payment.mean() == pytest.approx(0.5, abs=2 / len(cases) ** 0.5)
    for case in cases.itertuples():
        merchant_txns = deduplicated[deduplicated["merchant_id"] == case.merchant_id]
        assert case.category in set(merchant_txns["category"])
        assert case.description.startswith(
            tuple(merchant_txns["description"].fillna(""))
        )
        assert case.description.endswith(tuple(synthesis.FRAUD_MARKERS))
        assert (synthesis.HIGH_VALUE_MARKER in case.description) == (
            case.amount > 1_000
        )


def test_fraud_cases_sample_unseen_merchants_or_fall_back_to_all(tight_spark):
    merchants_by_customer = {"everywhere": "abcdef", "choosy": "bbce"}
    rows = [
        (f"{customer}{n}", customer, merchant, START, float(n))
        for customer, merchants in merchants_by_customer.items()
        for n, merchant in enumerate(merchants)
    ]
    cases = synthesis.generate_fraud_cases(
        make_df(tight_spark, schemas.TRANSACTIONS, rows), 200
    ).toPandas()
    sampled_merchants = cases.groupby("customer_id")["merchant_id"].agg(set).to_dict()
    assert sampled_merchants == {"everywhere": set("abcdef"), "choosy": set("adf")}


def test_synthetic_transactions_follow_customer_profiles(spark):
    customers_df = synthesis.generate_customers(spark, 20)
    merchants_df = synthesis.generate_merchants(spark, 300)
    period = (START, datetime(2025, 1, 1))
    txns = synthesis.synthesize_transactions(
        customers_df, merchants_df, 6_000, period, fraud_ratio=0.05
    ).toPandas()
    assert (txns["transaction_id"].nunique(), txns["is_fraud"].sum()) == (6_000, 300)
    assert txns["txn_date"].between(*period).all() and txns["amount"].min() >= 0.01
    assert txns.groupby("merchant_id")["category"].nunique().max() == 1

    non_fraud_by_customer = txns[~txns["is_fraud"]].groupby("customer_id")
    avg_amounts = collect_as_dict(customers_df, "customer_id", "customer_avg_amount")
    assert non_fraud_by_customer["amount"].median().to_dict() == pytest.approx(
        avg_amounts, abs=12
    )
    top_merchant_share = non_fraud_by_customer["merchant_id"].agg(
        lambda ids: ids.value_counts(normalize=True).iloc[:20].sum()
    )
    assert top_merchant_share.between(0.7, 0.95).all()


def test_synthetic_history_keeps_size_and_customers_with_new_transaction_ids(
    spark, medium_tables, booked
):
    txns = features.synthesize_transactions(spark, medium_tables).toPandas()
    assert (
        len(set(txns["transaction_id"]) - set(booked["transaction_id"]))
        == booked["transaction_id"].nunique()
    )
    assert set(txns["customer_id"]) <= set(booked["customer_id"]) and txns.notna().all(
        axis=None
    )
