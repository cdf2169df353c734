"""Missing-value handling, ratios and constants."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnan, lit, try_divide, when

INFINITY = float("inf")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(column) < INFINITY, as_column(column))


def nan_to_null(column: Column | str) -> Column:
    return when(~isnan(column), as_column(column))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, which stays fast for thousands of values."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
