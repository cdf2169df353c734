from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from oddspend.session import run_concurrently
from oddspend.sources.model_registry import ModelRegistry
from oddspend.sources.scratch import materialize, scratch_scope, get_scratch_root
from oddspend.sources.table import Table
from tests.building import make_df
from tests.comparing import collect_as_dict

KEY_VALUE_SCHEMA = "key int, value string"


def test_add_upserts_rows_by_key(spark, folder):
    table = Table(spark, folder, keys=["key"]).replace(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")])
    )
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [(2, "newer"), (3, "newer")]), "first")
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [(3, None)]), "second")
    expected = {1: "old", 2: "newer", 3: None}
    assert (collect_as_dict(table.read(), "key", "value"), table.count()) == (
        expected,
        3,
    )
    assert collect_as_dict(table.read(without="second"), "key", "value")[3] == "newer"
    assert collect_as_dict(table.compact().read(), "key", "value") == expected
    assert (len(table.folders()), len(table.superseded())) == (1, 3)


def test_keyed_table_compacts_automatically(spark, folder, monkeypatch):
    monkeypatch.setattr("oddspend.sources.table._UPSERTS_BETWEEN_COMPACTIONS", 2)
    table = Table(spark, folder, keys=["key"])
    for i in range(4):
        table.add(make_df(spark, KEY_VALUE_SCHEMA, [(i % 3, str(i))]), f"batch_{i}")
    assert (
        collect_as_dict(table.read(), "key", "value") == {0: "3", 1: "1", 2: "2"}
        and len(table.folders()) == 2
    )
    assert collect_as_dict(table.read(without="batch_3"), "key", "value")[0] == "0"


def test_add_is_idempotent_after_compaction(spark, folder):
    table = (
        Table(spark, f"{folder}/odd [name]")
        .add(spark.range(3), "only")
        .compact()
        .add(spark.range(3), "only")
    )
    assert table.read().count() == table.count() == 3


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(spark, folder).replace(spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).filter("id < 99 or isnull(raise_error('stopped'))")
        )
    assert table.read().count() == 5
    assert table.replace(spark.range(2)).read().count() == 2


def test_missing_table_reads_as_empty_only_with_schema(spark, folder):
    assert Table(spark, folder, schema=KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_registry_assigns_ranks_and_looks_up_versions(spark, folder):
    registry = ModelRegistry(spark, folder)
    created_at = datetime(2024, 1, 1)
    entries = [
        ("forest", {"f1": 0.7, "seconds": 9.0}),
        ("other", {}),
        ("forest", {"f1": 0.7, "seconds": 2.0}),
    ]
    versions = [
        registry.register(model, "test", "nowhere", metrics, created_at=created_at)
        for model, metrics in entries
    ]
    assert versions == ["v1", "v1", "v2"]
    assert registry.latest("forest").model_version == "v2"
    assert registry.best("forest", "f1").model_version == "v1"
    assert (
        registry.best("forest", "seconds", higher_is_better=False).model_version == "v2"
    )
    assert registry.version("forest", "v1").metrics == entries[0][1]
    assert collect_as_dict(
        registry.versions("forest"), "model_version", "is_latest"
    ) == {"v1": False, "v2": True}
    assert registry.models().count() == 2 and registry.latest("absent") is None


def test_cleanup_preserves_folders_from_previous_runs(spark, folder, monkeypatch):
    table = Table(spark, folder).replace(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "earlier run")])
    )
    previous_run_folders = table.folders()
    monkeypatch.setattr("oddspend.sources.table._folders_of_this_run", set())
    for value in ("superseded", "current"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    table.tidy()
    assert table.superseded() == previous_run_folders and table.read().collect() == [
        (1, "current")
    ]
