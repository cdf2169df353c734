"""Rule-based data-quality checks. All rules are evaluated in one pass over the table."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from oddspend.functions.numbers import INFINITY, nan_to_null
from oddspend.functions.times import DEFAULT_FORMAT, is_valid_timestamp
from oddspend.operators.hot_keys import salted_join_lookup, find_hot_values
from oddspend.operators.relational import (
    top_n_per_group,
    literal_table,
    require_columns,
)
from oddspend.sources.scratch import materialize

log = logging.getLogger(__name__)

_SUPPORTED_TYPES = {
    "range": (NumericType, StringType),
    "string_length": StringType,
    "datetime": (StringType, DateType, TimestampType, TimestampNTZType),
}
_FAILURE_SCHEMA = (
    "struct<rule_place: int, rule: string, text_value: string, number_value: double>"
)


@dataclasses.dataclass(frozen=True)
class Rule:
    """A validation rule for a single column. NaN is treated as null.

    - ``not_null`` rejects nulls.
    - ``unique`` rejects all occurrences of a value except the one with the smallest row id; nulls compare equal.
    - ``range`` and ``string_length`` reject values outside the inclusive ``min`` and ``max``; nulls pass.
    - ``datetime`` rejects nulls and strings that are not valid timestamps in the strftime ``format``.

    Unknown rule types pass with a warning, so that several validators can share one rule list.
    """

    field: str
    rule_type: str
    parameters: Mapping[str, Any] | None = None
    description: str | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or f"{self.field}_{self.rule_type}"

    def parameter(self, name: str, default: Any) -> Any:
        value = (self.parameters or {}).get(name)
        return default if value is None else value


# Rules applied to a batch of transactions unless the caller provides their own.
DEFAULT_RULES = (
    Rule(
        "transaction_id",
        "not_null",
        {},
        "Every row names its transaction",
        "id_not_null",
    ),
    Rule("transaction_id", "unique", {}, "No transaction comes twice", "id_unique"),
    Rule(
        "amount",
        "range",
        {"min": 0, "max": 1_000_000},
        "Amounts are plausible",
        "amount_range",
    ),
    Rule(
        "description", "not_null", {}, "Statement text is given", "description_not_null"
    ),
    Rule(
        "description",
        "string_length",
        {"min": 5, "max": 1_000},
        "Its length is plausible",
        "description_length",
    ),
    Rule(
        "txn_date",
        "datetime",
        {"format": DEFAULT_FORMAT},
        "The time of payment is readable",
        "date_format",
    ),
)


def with_failed_rules(
    df: DataFrame,
    row_id: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    repeats: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``failed_rules``: the labels of the rules each row fails, in rule order.

    ``repeats`` maps a field to a condition that flags its duplicates, for when they are detected outside this table.
    """
    require_columns(df, [row_id, *(rule.field for rule in rules)])
    prepared, conditions = _failure_conditions(df, row_id, rules, repeats or {})
    labels = array(
        *(when(conditions[index], rule.label) for index, rule in enumerate(rules))
    )
    return prepared.select(
        *df.columns, array_compact(labels.cast("array<string>")).alias("failed_rules")
    )


def list_failures(
    df: DataFrame, row_id: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per input row and failed rule, with the offending ``text_value`` or ``number_value``.

    ``rule_place`` is the zero-based index into ``rules``. Rules on missing columns produce no rows.
    """
    require_columns(df, [row_id])
    prepared, conditions = _failure_conditions(df, row_id, rules, {})

    def build_failure_struct(index: int, rule: Rule) -> Column:
        is_numeric = isinstance(df.schema[rule.field].dataType, NumericType)
        values = (
            (lit(None), col(rule.field)) if is_numeric else (col(rule.field), lit(None))
        )
        return when(
            conditions[index],
            struct(lit(index), lit(rule.label), *values).cast(_FAILURE_SCHEMA),
        )

    failure_structs = array(
        *(build_failure_struct(index, rules[index]) for index in conditions)
    ).cast(f"array<{_FAILURE_SCHEMA}>")
    failures = prepared.select(
        row_id, explode(failure_structs).alias("finding")
    ).filter("finding is not null")
    return failures.select(row_id, "finding.*")


def summarize_failures(
    df: DataFrame,
    row_id: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_examples: int = 10,
) -> DataFrame:
    """Return each rule's ``failure_count`` and first ``failures``. A missing column counts as one failure."""
    value = coalesce("text_value", col("number_value").cast("string")).alias("value")
    failures = materialize(
        list_failures(df, row_id, rules).select(
            "rule_place", col(row_id).alias("row"), value
        )
    )
    counts = failures.groupBy("rule_place").agg(count("*").alias("found"))
    examples = top_n_per_group(failures, ["rule_place"], ["row"], max_examples).groupBy(
        "rule_place"
    )
    examples = examples.agg(
        sort_array(collect_list(struct("row", "value"))).alias("failures")
    )

    rule_records = [
        {"rule_place": index, **dataclasses.asdict(rule)}
        for index, rule in enumerate(rules)
    ]
    schema = "rule_place int, field string, rule_type string, description string"
    rules_df = literal_table(df.sparkSession, rule_records, schema)
    failure_count = coalesce("found", (~col("field").isin(df.columns)).cast("long"))
    return rules_df.join(
        counts.join(examples, "rule_place"), "rule_place", "left"
    ).select(
        *rules_df.columns,
        failure_count.alias("failure_count"),
        (failure_count == 0).alias("is_valid"),
        coalesce("failures", array()).alias("failures"),
    )


def failure_rates(
    df: DataFrame, row_id: str, group_column: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the row count, failure count and failure rate per group (such as a source file) and rule."""
    require_columns(df, [row_id, group_column, *(rule.field for rule in rules)])
    prepared, conditions = _failure_conditions(df, row_id, rules, {})
    counts = (
        struct(
            lit(rule.label).alias("rule"),
            count_if(conditions[index]).alias("failure_count"),
        )
        for index, rule in enumerate(rules)
    )
    groups = prepared.groupBy(group_column).agg(
        count("*").alias("row_count"), array(*counts).alias("counts")
    )
    by_rule = groups.select(group_column, "row_count", inline("counts")).select(
        group_column, "rule", "row_count", "failure_count"
    )
    return by_rule.withColumn("failure_rate", col("failure_count") / col("row_count"))


def _failure_conditions(
    df: DataFrame, row_id: str, rules: Sequence[Rule], repeats: Mapping[str, Column]
) -> tuple[DataFrame, dict[int, Column]]:
    """Return ``df`` with any helper columns, and the failure conditions by rule index. Skip rules on missing columns."""
    prepared, conditions = df, {}
    for index, rule in enumerate(rules):
        if rule.field not in df.columns:
            continue
        data_type = df.schema[rule.field].dataType
        if not isinstance(data_type, _SUPPORTED_TYPES.get(rule.rule_type, object)):
            raise ValueError(
                f"A {rule.rule_type} rule cannot check {rule.field}, which is {data_type.simpleString()}"
            )
        value = (
            nan_to_null(rule.field)
            if isinstance(data_type, FractionalType)
            else col(rule.field)
        )
        if rule.rule_type != "unique":
            conditions[index] = _row_failure_condition(
                rule, value, isinstance(data_type, StringType)
            )
        elif rule.field in repeats:
            conditions[index] = repeats[rule.field]
        else:
            join_key = f"_value_{index}"
            first_id_column = f"_first_{index}"
            occurrences = df.groupBy(value.alias(join_key)).agg(
                F.min(row_id).alias(first_id_column), count("*").alias("times")
            )
            duplicates = occurrences.filter("times > 1").drop("times")
            hot_values = find_hot_values(df.select(value.alias(join_key)), join_key)
            prepared = salted_join_lookup(
                prepared.withColumn(join_key, value),
                duplicates,
                join_key,
                hot_values,
                nulls_match=True,
            )
            conditions[index] = col(row_id) > col(first_id_column)
    return prepared, conditions


def _row_failure_condition(rule: Rule, value: Column, is_string: bool) -> Column:
    if rule.rule_type == "not_null" or (rule.rule_type == "datetime" and not is_string):
        return value.isNull()
    if rule.rule_type == "datetime":
        return ~is_valid_timestamp(value, rule.parameter("format", DEFAULT_FORMAT))
    if rule.rule_type in ("range", "string_length"):
        bounds = _normalize_bound(rule.parameter("min", -INFINITY)), _normalize_bound(
            rule.parameter("max", INFINITY)
        )
        if rule.rule_type == "range" and is_string:
            # Non-numeric strings fail, but NaN is still treated as null.
            numeric_value = value.try_cast("double")
            return (value.isNotNull() & numeric_value.isNull()) | ~nan_to_null(
                numeric_value
            ).between(*bounds)
        return ~(length(value) if is_string else value).between(*bounds)
    log.warning(
        "Skipping the rule on %s: its type %r is unknown", rule.field, rule.rule_type
    )
    return lit(False)


def _normalize_bound(value: Any) -> int | float:
    """Parse a bound, keeping integers as ``int`` because doubles lose precision on large values."""
    text = str(value).strip()
    return (
        int(text)
        if text.lstrip("+-").isdigit() and abs(int(text)) < 2**63
        else float(text)
    )
