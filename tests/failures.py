"""Fault injection helpers that simulate a job crashing during a given write."""

from __future__ import annotations

from unittest.mock import patch

from oddspend.sources import files


class Stopped(Exception):
    pass


def fail_before_commit(table_name: str):
    """Return a patch under which the table's data files are written but the commit fails."""
    original_write_json = files.write_json

    def write_json_or_fail(spark, path: str, document) -> None:
        if f"/{table_name}/" in path:
            raise Stopped(f"Stopped before {path}")
        original_write_json(spark, path, document)

    return patch.object(files, "write_json", write_json_or_fail)
