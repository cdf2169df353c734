"""Check that every query with a reference SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from oddspend.queries.catalog import discover_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SESSION_FOR_TABLES = {
    "medium_tables": "spark",
    "awkward_tables": "tight_spark",
    "empty_tables": "spark",
}


def compare_with_sql(spark, data_dir: str, name: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    inputs = {
        tables: (get_fixture(session), get_fixture(tables))
        for tables, session in SESSION_FOR_TABLES.items()
    }
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare_with_sql, *inputs[case["tables"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", SESSION_FOR_TABLES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
