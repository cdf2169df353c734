"""Mix data sources into a single training order that follows a time-varying curriculum.

Training time runs from 0 to 1. A source's schedule is a piecewise linear function, given as weights at evenly spaced
knots. Its integral determines the source's share of the word budget, and its cumulative integral gives the number of
words to consume by any point in time. Inverting the cumulative integral gives each document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from oddspend.llm.corpus import (
    keyed_documents,
    keyed_texts,
    let,
    settle,
    unpack_documents,
    split_words,
)
from oddspend.operators.ordering import with_row_number, with_running_totals
from oddspend.operators.relational import join_lookup, require_columns
from oddspend.sources.scratch import materialize_with_count

# Approximate minimum number of documents per slice when computing a source's running word count.
_SLICE_ROWS = 512


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``. ``draws`` has one row per sampled document and epoch, sorted by position."""

    docs: DataFrame
    sized: DataFrame
    targets: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return one row per document with its source's size and target, sampled words (``taken``) and ``positions``."""
        positions = self.draws.groupBy("key").agg(
            sort_array(collect_list("position")).alias("positions")
        )
        usage_df = join_lookup(
            self.sized, self.targets, ["source"], nulls_match=True
        ).join(positions, "key", "left")
        usage_df = usage_df.withColumn("positions", coalesce("positions", array()))
        sampled_words = (col("size") * size("positions")).alias("taken")
        return usage_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "positions",
        )

    def training_rows(self, with_positions: bool = True) -> DataFrame:
        """Return the documents in training order, one row per draw, optionally with ``epoch`` and ``position``."""
        sampled_docs = (
            keyed_documents(self.docs)
            .join(self.draws, "key")
            .orderBy("position", "key", "epoch")
        )
        return unpack_documents(
            sampled_docs,
            {name: col(name) for name in ("epoch", "position") if with_positions},
        )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count using ``schedules``, a table of ``(source, weights)``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Whole
    documents are sampled in an order determined by ``seed``, to within half a document of the source's target.
    Null is treated as a regular source. Sources without a schedule and documents without words are never sampled.
    Duplicate rows count once, and ties in position are broken by id. Fails if a weight is negative or a source has
    multiple schedules.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and at least one epoch must be allowed"
        )
    require_columns(docs, ["source"])
    texts = keyed_texts(docs, col("source").cast("string"))
    word_counts = texts.select(
        "key", "source", size(split_words(col("text"))).cast("long").alias("size")
    )
    doc_sizes = settle(
        word_counts.groupBy("key", "size").agg(F.min("source").alias("source"))
    )
    targets = settle(_compute_source_targets(doc_sizes, schedules, share, max_epochs))

    candidates = doc_sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(seed), "key")
    )
    candidates = with_running_totals(
        candidates,
        ["source"],
        ["lot", "key"],
        {"read": col("size")},
        slice_rows=_SLICE_ROWS,
    )
    doc_epochs = join_lookup(candidates, targets, ["source"], nulls_match=True)
    doc_epochs = doc_epochs.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    midpoint = col("epoch") * col("source_size") + col("read") - col("size") / 2
    position = _schedule_inverse_cdf(
        midpoint / col("target"), col("weights"), col("integrals")
    )
    draws = doc_epochs.filter(midpoint < col("target")).select(
        "key", "epoch", position.alias("position")
    )
    return Mix(
        docs,
        doc_sizes,
        targets.select("source", "source_size", "target"),
        settle(draws.orderBy("position")),
    )


def cyclic_curriculum(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), warm_up: float = 0.5
) -> DataFrame:
    """Build schedules with mean ``weights`` assigned round-robin to the sources, sorted by code point with null last.

    At the start of training, each weight is shifted towards the overall mean by the fraction ``warm_up``. At the end,
    it is shifted away from the mean by the same amount.
    """
    distinct_sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", isnull("source"))
    )
    sources, n_sources = materialize_with_count(distinct_sources)
    numbered = with_row_number(
        sources, [], ["unnamed", "source"], "number", at_most=n_sources
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    offset = (sum(weights) / len(weights) - weight) * warm_up
    return numbered.select(
        "source", array(weight + offset, weight - offset).alias("weights")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count: its weight times a common scale factor, capped at its capacity."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_lookup(
        totals, _with_schedule_integrals(schedules), ["source"], nulls_match=True
    ).fillna({"weight": 0.0})
    sources, n_sources = materialize_with_count(
        sources.withColumn("capacity", col("source_size") * max_epochs)
    )
    capacity = col("capacity")
    weight = col("weight")

    # Water-filling: sources saturate in order of capacity / weight. Each row assumes that only it and the preceding
    # rows are unsaturated. That never overestimates the scale factor and is exact for one row, so take the maximum.
    weighted_sources = sources.filter(weight > 0).withColumn(
        "tightness", -capacity / weight
    )
    running_cols = {"open_capacity": capacity, "open_weight": weight}
    cumulative = with_running_totals(
        weighted_sources,
        [],
        ["tightness", "source"],
        running_cols,
        {"all": capacity},
        n_sources,
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = cumulative.agg(
        F.max((budget - (col("all") - col("open_capacity"))) / col("open_weight"))
    ).first()[0]
    return sources.withColumn("target", least(capacity, weight * (scale or 0.0)))


def _with_schedule_integrals(schedules: DataFrame) -> DataFrame:
    """Validate schedules and add their cumulative ``integrals`` at each knot (unit spacing) and mean ``weight``."""
    by_source = schedules.groupBy(col("source").cast("string").alias("source")).agg(
        F.max(col("weights").cast("array<double>")).alias("given"),
        count("*").alias("schedules"),
    )
    knots, weights = col("given"), col("weights")
    is_valid = (
        (col("schedules") == 1)
        & (size(knots) > 0)
        & forall(knots, lambda knot: knot.between(0, 1e300))
    )
    validated = when(
        is_valid, when(size(knots) == 1, concat(knots, knots)).otherwise(knots)
    ).otherwise(
        raise_error(
            "Each source needs one schedule of finite weights that are not negative"
        )
    )
    integrals = aggregate(
        sequence(lit(1), size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    integrated = by_source.select("source", validated.alias("weights")).withColumn(
        "integrals", integrals
    )
    return integrated.withColumn(
        "weight", element_at("integrals", -1) / (size(weights) - 1)
    )


def _schedule_inverse_cdf(
    fraction: Column, weights: Column, integrals: Column
) -> Column:
    """Return the time at which a schedule has consumed ``fraction`` of its words. The CDF is piecewise quadratic."""
    target_area = fraction * element_at(integrals, -1)
    n_segments = size(weights) - 1

    def invert_segment(i: Column) -> Column:
        remaining = target_area - integrals[i]
        rate = weights[i]
        slope = weights[i + 1] - weights[i]
        sqrt_discriminant = sqrt(
            greatest(rate * rate + 2 * slope * remaining, lit(0.0))
        )
        return (
            i + coalesce(try_divide(2 * remaining, rate + sqrt_discriminant), lit(0.0))
        ) / n_segments

    return let(
        least(size(F.filter(integrals, lambda area: area <= target_area)), n_segments)
        - 1,
        invert_segment,
    )
