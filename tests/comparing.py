"""Helpers for comparing tables, ignoring row order and with floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        matches = _match_mask(actual[name], expected[name])
        if not matches.all():
            actual_row, expected_row = (
                table.slice(matches.argmin(), 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first: {actual_row} != {expected_row}"
            )


def collect_as_dict(df: DataFrame, key: str, *value_cols: str) -> dict:
    """Collect a DataFrame into a dict mapping a unique key to one column's value, or to a tuple of several."""
    rows = df.select(key, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _match_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        return np.array(
            [
                repr(a) == repr(b)
                for a, b in zip(actual.to_pylist(), expected.to_pylist())
            ],
            bool,
        )
    nulls_match = (
        pc.equal(pc.is_null(actual), pc.is_null(expected)).to_numpy().astype(bool)
    )
    return nulls_match & np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=2e-9, equal_nan=True
    )
