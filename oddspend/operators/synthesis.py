"""Generate labelled test data for detectors: fraud cases for a real table, and fully synthetic transaction tables.

Random values are hashes of the seed and the row number, so the same seed produces the same rows on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    format_string,
    greatest,
    lit,
    make_dt_interval,
    map_from_arrays,
    md5,
    min_by,
    replace,
    translate,
    try_element_at,
    when,
)

from oddspend.functions import draws
from oddspend.functions.times import MICROS_PER_SECOND, micros_between, moment
from oddspend.operators.features import LARGE_ZSCORES, TINY_AMOUNTS, amount_profiles
from oddspend.operators.ordering import with_row_number, with_running_totals
from oddspend.operators.relational import join_lookup
from oddspend.sources.scratch import materialize, materialize_with_count

# Three description templates per category; "*" is the placeholder for the merchant name.
TEMPLATES = {
    "Dining": ["Dinner at *", "* takeaway", "Coffee from *"],
    "Gadgets": ["* online order", "Phone repair at *", "* app licence"],
    "Household": ["* power bill", "* broadband", "Water supply by *"],
    "Leisure": ["* cinema seats", "Membership at *", "* festival pass"],
    "Lodging": ["Room at *", "* holiday flat", "Campsite *"],
    "Motoring": ["* fuel stop", "Tyres from *", "Parking by *"],
    "Pantry": ["* supermarket", "Bakery *", "Vegetable box from *"],
    "Sundry": ["* kiosk", "Postage at *", "Gift from *"],
    "Trades": ["* plumbing", "Cleaning by *", "* locksmith visit"],
    "Wellness": ["* chemist", "Eye test at *", "* physiotherapy"],
}
FRAUD_MARKERS = [
    "RUSH",
    "ABROAD",
    "RETRY",
    "KEYED BY HAND",
    "CHIP FALLBACK",
    "NEW DEVICE",
    "OFFLINE",
    "NO SIGNATURE",
]
HIGH_VALUE = 1_000
HIGH_VALUE_MARKER = "HIGH VALUE"

MEAN_AMOUNTS = (20.0, 200.0)
AMOUNT_DEVIATIONS = (5.0, 50.0)
USUAL_MERCHANTS = (5, 20)
USUAL_MERCHANT_SHARE = 0.8
RECENT_SHARE = 0.3


@dataclass(frozen=True)
class _RowSampler:
    """Deterministic per-row random values, keyed on ``row_no``."""

    seed: int
    kind: str

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return draws.uniform(
            self.seed, f"{self.kind}/{salt}", "row_no", low=low, high=high
        )

    def number(self, salt: str, max_value: Column | int) -> Column:
        return (
            draws.random_int_below(
                max_value, self.seed, f"{self.kind}/{salt}", "row_no"
            )
            + 1
        )

    def choice(self, salt: str, options: Column) -> Column:
        return draws.choice(options, self.seed, f"{self.kind}/{salt}", "row_no")

    def transaction_id(self) -> Column:
        return concat(
            lit("TXN_"), md5(concat_ws("/", lit(self.seed), lit(self.kind), "row_no"))
        )

    def time(self, start: Column, end: Column, fraction: float = 1.0) -> Column:
        """Sample a timestamp in the last ``fraction`` of the range, a whole number of seconds before ``end``."""
        seconds = floor(
            self.uniform("time", high=fraction)
            * micros_between(start, end)
            / MICROS_PER_SECOND
        )
        return end - make_dt_interval(secs=seconds)


def generate_customers(
    spark: SparkSession, count: int = 10_000, seed: int = 42
) -> DataFrame:
    """Generate customers with an amount mean and standard deviation, matching the ``amount_profiles`` schema."""
    sampler = _RowSampler(seed, "customer")
    df = spark.range(count).toDF("row_no")
    return df.select(
        format_string("CUST_%08x", "row_no").alias("customer_id"),
        sampler.uniform("mean", *MEAN_AMOUNTS).alias("customer_avg_amount"),
        sampler.uniform("deviation", *AMOUNT_DEVIATIONS).alias("customer_std_amount"),
    )


def generate_merchants(
    spark: SparkSession, count: int = 1_000, seed: int = 42
) -> DataFrame:
    sampler = _RowSampler(seed, "merchant")
    df = spark.range(count).toDF("row_no")
    return df.select(
        format_string("MERCH_%08x", "row_no").alias("merchant_id"),
        sampler.choice("category", lit(list(TEMPLATES))).alias("category"),
    )


def synthesize_transactions(
    profiles: DataFrame,
    merchants: DataFrame,
    count: int,
    period: tuple[datetime, datetime],
    fraud_ratio: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Generate ``count`` labelled transactions for the given customers and merchants, ``fraud_ratio`` of them fraud.

    Each customer mostly pays a few regular merchants, and amounts are normally distributed around the customer's mean.
    """
    fraud_count = int(count * fraud_ratio)
    customers, customer_count = _number_rows(
        profiles.dropna(), "customer_id", "customer_no"
    )
    merchant_lookup, merchant_count = _number_rows(
        merchants.select("merchant_id", "category"), "merchant_id", "merchant_no"
    )
    sampler = _RowSampler(seed, "usual")
    df = _generate_rows_with_customers(
        count - fraud_count, customers, customer_count, sampler
    )

    min_regular, max_regular = USUAL_MERCHANTS
    regular_index = sampler.number(
        "habit",
        draws.random_int_below(
            max_regular - min_regular + 1, seed, "habits", "customer_id"
        )
        + min_regular,
    )
    regular_merchant_no = (
        draws.random_int_below(
            merchant_count, seed, "usual merchant", "customer_id", regular_index
        )
        + 1
    )
    merchant_no = when(
        sampler.uniform("loyal") < USUAL_MERCHANT_SHARE, regular_merchant_no
    ).otherwise(sampler.number("any", merchant_count))
    df = join_lookup(
        df.withColumn("merchant_no", merchant_no),
        merchant_lookup,
        ["merchant_no"],
        "inner",
    )

    amount = col("customer_avg_amount") + col("customer_std_amount") * draws.normal(
        seed, "amount", "row_no"
    )
    df = df.withColumn("amount", F.round(greatest(amount, lit(TINY_AMOUNTS[0])), 2))
    legitimate = materialize(
        _as_transactions(
            df,
            sampler,
            sampler.time(*map(moment, period)),
            _generate_description(sampler),
            None,
        )
    )
    return legitimate.unionByName(
        generate_fraud_cases(legitimate, fraud_count, seed, profiles)
    )


def generate_fraud_cases(
    transactions: DataFrame,
    count: int,
    seed: int = 42,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Generate ``count`` labelled fraud rows using the customers, merchants and recent dates of ``transactions``.

    Each case is a tiny or very large payment to a merchant the customer has never paid. Only customers with an
    amount standard deviation are sampled; pass ``profiles`` to supply it instead of deriving it from the table.
    The description is sampled uniformly from the merchant's transactions.
    """
    profiles = amount_profiles(transactions) if profiles is None else profiles
    customers, customer_count = _number_rows(
        profiles.dropna(), "customer_id", "customer_no"
    )
    merchants, merchant_count = _number_rows(
        _extract_merchants(transactions, seed), "merchant_id", "merchant_no"
    )
    row_count, start, end = transactions.agg(
        F.count("*"), F.min("txn_date"), F.max("txn_date")
    ).first()
    # Include the row count in the id hash so that cases appended to an earlier result get new ids.
    sampler = _RowSampler(seed, f"fraud after {row_count}")

    cases = materialize(
        _generate_rows_with_customers(count, customers, customer_count, sampler)
    )
    sampled_merchants = _sample_unfamiliar_merchants(
        cases, transactions, merchants, merchant_count, sampler
    )
    cases = join_lookup(
        cases.join(sampled_merchants, "row_no"), merchants, ["merchant_no"]
    )
    cases = cases.withColumn("text_no", sampler.number("text", col("merchant_rows")))
    descriptions = transactions.select(
        "merchant_id", "transaction_id", coalesce("description", lit("")).alias("text")
    )
    descriptions = with_row_number(
        materialize(descriptions),
        ["merchant_id"],
        ["transaction_id", "text"],
        "text_no",
        at_most=row_count,
    )
    cases = join_lookup(
        cases, descriptions.drop("transaction_id"), ["merchant_id", "text_no"]
    )

    large_amount = col("customer_avg_amount") + col(
        "customer_std_amount"
    ) * sampler.uniform("large", *LARGE_ZSCORES)
    amount = when(
        sampler.uniform("kind") < 0.5, sampler.uniform("tiny", *TINY_AMOUNTS)
    ).otherwise(large_amount)
    txn_date = (
        sampler.time(moment(start), moment(end), RECENT_SHARE)
        if end
        else lit(None).cast("timestamp_ntz")
    )
    description = col("text")
    fraud_marker = sampler.choice("marker", lit(FRAUD_MARKERS))
    return _as_transactions(
        cases.withColumn("amount", F.round(amount, 2)),
        sampler,
        txn_date,
        description,
        fraud_marker,
    )


def _number_rows(
    df: DataFrame, id_column: str, output_column: str
) -> tuple[DataFrame, int]:
    non_null_rows, count = materialize_with_count(df.filter(col(id_column).isNotNull()))
    return (
        with_row_number(non_null_rows, [], [id_column], output_column, at_most=count),
        count,
    )


def _generate_rows_with_customers(
    count: int, customers: DataFrame, customer_count: int, sampler: _RowSampler
) -> DataFrame:
    df = customers.sparkSession.range(count).toDF("row_no")
    sampled = df.withColumn("customer_no", sampler.number("customer", customer_count))
    return join_lookup(sampled, customers, ["customer_no"], "inner")


def _extract_merchants(transactions: DataFrame, seed: int) -> DataFrame:
    """Return each merchant with its row count and the category of a randomly sampled transaction."""
    sample_key = when(
        col("category").isNotNull(),
        draws.uniform(seed, "merchant sample", "transaction_id"),
    )
    return transactions.groupBy("merchant_id").agg(
        F.count("*").alias("merchant_rows"),
        min_by("category", sample_key).alias("category"),
    )


def _sample_unfamiliar_merchants(
    cases: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    merchant_count: int,
    sampler: _RowSampler,
) -> DataFrame:
    """For each case, uniformly sample a ``merchant_no`` its customer has never paid, falling back to any merchant.

    The n-th unfamiliar merchant's number is n plus the count of familiar merchants before it, which avoids
    enumerating the unfamiliar ones. That count is a running total over the union of a customer's familiar
    merchants and cases.
    """
    customer_key = ["customer_id"]
    pairs = join_lookup(
        transactions.select(*customer_key, "merchant_id"),
        cases.select(customer_key).distinct(),
        customer_key,
        "inner",
    )
    familiar = join_lookup(
        pairs.distinct(),
        merchants.select("merchant_id", "merchant_no"),
        ["merchant_id"],
        "inner",
    )
    familiar, familiar_count = materialize_with_count(familiar)
    unfamiliar_counts = familiar.groupBy(customer_key).agg(
        (merchant_count - F.count("*")).alias("unpaid")
    )
    samples = join_lookup(
        cases.select("row_no", *customer_key), unfamiliar_counts, customer_key
    ).fillna(merchant_count, ["unpaid"])
    samples = samples.withColumn("nth", sampler.number("merchant", col("unpaid")))

    familiar = with_row_number(
        familiar, customer_key, ["merchant_no"], "paid_no", at_most=familiar_count
    )
    skip_positions = familiar.select(
        *customer_key, "paid_no", (col("merchant_no") - col("paid_no")).alias("nth")
    )
    combined, row_count = materialize_with_count(
        samples.unionByName(skip_positions, allowMissingColumns=True)
    )
    is_familiar = col("paid_no").isNotNull().cast("int")
    running_totals = with_running_totals(
        combined,
        customer_key,
        ["nth", "paid_no", "row_no"],
        {"skipped": is_familiar},
        at_most=row_count,
    )
    merchant_no = when(col("unpaid") > 0, col("nth") + col("skipped")).otherwise(
        sampler.number("any", merchant_count)
    )
    return running_totals.filter("row_no is not null").select(
        "row_no", merchant_no.alias("merchant_no")
    )


def _generate_description(sampler: _RowSampler) -> Column:
    """Fill a template for the row's category with a merchant name, letters only so text cleaning keeps it intact."""
    templates_by_category = map_from_arrays(
        lit(list(TEMPLATES)), lit(list(TEMPLATES.values()))
    )
    templates = coalesce(
        try_element_at(templates_by_category, "category"),
        templates_by_category["Sundry"],
    )
    merchant_name = translate(F.hex(crc32("merchant_id")), "0123456789", "GHIKLMNORU")
    return replace(sampler.choice("template", templates), lit("*"), merchant_name)


def _as_transactions(
    df: DataFrame,
    sampler: _RowSampler,
    txn_date: Column,
    description: Column,
    fraud_marker: Column | None,
) -> DataFrame:
    high_value_marker = when(col("amount") > HIGH_VALUE, HIGH_VALUE_MARKER)
    return df.select(
        sampler.transaction_id().alias("transaction_id"),
        "customer_id",
        "merchant_id",
        txn_date.alias("txn_date"),
        "amount",
        concat_ws(" ", description, high_value_marker, lit(fraud_marker)).alias(
            "description"
        ),
        "category",
        lit(fraud_marker is not None).alias("is_fraud"),
    )
