"""Save and load validation rules as JSON files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from oddspend.operators.validation import Rule
from oddspend.sources import files


def save_rules(spark: SparkSession, rules: Sequence[Rule], path: str) -> None:
    files.write_json(spark, path, [asdict(rule) for rule in rules])


def load_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Load rules from a JSON array of objects. Only ``field`` and ``rule_type`` are required.

    An invalid file raises an error, since falling back to other rules would hide data quality issues.
    """
    try:
        return [Rule(**entry) for entry in files.read_json(spark, path)]
    except (TypeError, ValueError) as error:
        raise ValueError(f"{path} is not a rule list: {error}") from error
