"""Tests for the disk and memory footprint of searches. All test data is synthetic."""

from __future__ import annotations

import time
import tracemalloc
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lpad

from oddspend import limits
from oddspend.functions.matrices import from_matrix, pack, sparse_vectors
from oddspend.operators.detectors import scores
from oddspend.operators.search import distances, joins, rings, routing, selection, tiles
from oddspend.queries import detection, inputs, search
from oddspend.session import run_concurrently, clone_session
from oddspend.sources.scratch import materialize, wide_rows
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.building import make_points
from tests.comparing import collect_as_dict
from tests.sessions import get_shuffle_write_bytes

VECTORS = np.random.default_rng(0).normal(size=(320, 384)).astype(np.float32)
MANY_TILES = {
    limits.TILE_ROWS.setting: 80,
    limits.CHUNK_ROWS.setting: 80,
    limits.BROADCAST_QUERIES.setting: 0,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    vector_rows = [(f"T{i:03d}", vector) for i, vector in enumerate(VECTORS.tolist())]
    day = datetime(2024, 1, 1)
    rows_by_table = {
        "txn_vectors": vector_rows,
        "inbox_vectors": [
            (i, f"N{i}", vector[::-1]) for i, (_, vector) in enumerate(vector_rows)
        ],
        "txn_history": [
            (txn_id, "C", "M", day, 1.0, "tea", "Dining", txn_id < "T010")
            for txn_id, _ in vector_rows
        ],
    }
    return write_tables(tmp_path_factory.mktemp("vectors"), rows_by_table)


def session_with_scratch_dir(spark, scratch_dir: Path, settings: dict):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": scratch_dir,
    }
    return clone_session(spark, settings | conf)


def storage_amplification(scratch_dir: Path) -> float:
    return (
        sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
        / VECTORS.nbytes
    )


@pytest.fixture
def copies_left(spark, tables, tmp_path):
    """Return a function that runs a query and reports the ratio of remaining checkpoint bytes to raw vector bytes."""

    def run_query(query) -> float:
        conf = {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": tmp_path,
        }
        assert query(clone_session(spark, MANY_TILES | conf), tables).collect()
        assert list(tmp_path.iterdir())
        return (
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
            / VECTORS.nbytes
        )

    return run_query


def count_stored_neighbor_lists(scratch_dir: Path) -> int:
    arrow_tables = map(pq.read_table, scratch_dir.rglob("*.parquet"))
    columns = {selection.HITS, "nearest_neighbors"}
    return sum(
        len(table[name].drop_null())
        for table in arrow_tables
        for name in columns & set(table.column_names)
    )


def measure_peak_memory(action) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 60
    materialize(spark.range(1_000).repartition(4))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_concurrent_wide_rows_contexts_restore_session_config(spark):
    def read_codec_after_delay(seconds: float) -> str:
        with wide_rows(session):
            time.sleep(seconds)
            return session.conf.get(codec_key)

    codec_key = "spark.sql.parquet.compression.codec"
    session = clone_session(spark, {codec_key: "gzip"})
    assert run_concurrently(
        session,
        lambda: read_codec_after_delay(0.2),
        lambda: read_codec_after_delay(0.5),
    ) == ("zstd", "zstd")
    assert session.conf.get(codec_key) == "gzip"


def test_search_needs_no_merge_when_task_scans_full_corpus(spark, monkeypatch):
    def compare_spy(*args):
        results.append(routing.compare(*args))
        return results[-1]

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(joins, "compare", compare_spy)
    matrix, results = VECTORS[:, :16], []
    points = make_points(clone_session(spark, MANY_TILES), matrix)
    actual = collect_as_dict(joins.with_neighbors(points, points, 3), "id", "hits.id")
    assert actual == dict(enumerate(brute_force.neighbors(matrix, matrix, 3, "cosine")))
    assert [result.tiles_per_query for result in results] == [1]


def test_serialized_chunks_are_compressed():
    chunk = pa.table({"embedding": pack(from_matrix(VECTORS.round(1)))})
    (serialized,) = tiles._to_bytes(chunk)
    assert (
        tiles._from_bytes(serialized).equals(chunk)
        and len(serialized.as_py()) < chunk.nbytes / 2
    )


def test_scoring_leaves_no_vector_copies_besides_saved_index(copies_left):
    assert copies_left(detection.detect_from_saved_index) < 1.5


def test_dbscan_cleans_up_intermediate_vectors(copies_left):
    assert copies_left(detection.dbscan_clusters) < 2.5


def test_ensemble_scoring_cleans_up_intermediate_vectors_of_both_detectors(copies_left):
    assert copies_left(detection.ensemble_scores) < 2.7


def test_local_outlier_factor_cleans_up_neighbor_lists(copies_left):
    assert copies_left(detection.local_outlier_factor) < 2.2


def test_ann_recall_does_not_retain_query_copy_per_probe_setting(copies_left):
    assert copies_left(search.ann_recall_by_probes) < 5.5


def test_wide_rows_limits_arrow_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 8_000, 1, 1).select(lpad(col("id").cast("string"), 3_000, "0"))
    with wide_rows(spark):
        assert (
            max(
                row.bytes
                for row in df.mapInArrow(get_batch_sizes, "bytes long").collect()
            )
            < 9e6
        )


def test_rowwise_distances_do_not_copy_inputs():
    left = np.ones((10_000, 384), np.float32)
    right = np.zeros((10_000, 384), np.float32)
    assert (
        measure_peak_memory(
            lambda: distances._rowwise_distances(left, right, "squared_l2")
        )
        < left.nbytes / 4
    )
    assert set(distances._rowwise_distances(left, right, "squared_l2")) == {384}


def test_sparse_queries_are_not_densified_all_at_once():
    count, dim = 8_192, 1_024
    vectors = pack(
        sparse_vectors(
            (count, dim), np.arange(count), np.arange(count) % 64, np.ones(count)
        )
    )
    queries = pa.table({"number": np.arange(count), "embedding": vectors})
    corpus = pa.table({"embedding": vectors[:64], "ids": [[i] for i in range(64)]})
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                selection.nearest_in_tile(queries, corpus, 1, "cosine")
            )
        )
        < 4 * count * dim
    )
    assert [hits[0]["id"] for hits in results[0]["hits"].to_pylist()] == list(
        np.arange(count) % 64
    )


@pytest.mark.parametrize("pruned_percent", [0, 100])
def test_search_stores_only_points_and_chunks_during_comparison(
    spark, tables, tmp_path, monkeypatch, pruned_percent
):
    def compare_spy(*args):
        result = routing.compare(*args)
        captured.append(
            (
                storage_amplification(tmp_path),
                result.rows._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return result

    monkeypatch.setattr(joins, "compare", compare_spy)
    monkeypatch.setattr(rings, "_MIN_BLOCKS", 4)
    pruning_conf = {
        limits.UNPRUNED_PAIRS.setting: 0,
        limits.PRUNED_PERCENT.setting: pruned_percent,
    }
    captured = []
    scored_df = detection.neighbor_scores_similarity_rule(
        session_with_scratch_dir(spark, tmp_path, MANY_TILES | pruning_conf), tables
    )
    ((amplification, plan),) = captured
    assert scored_df.count() == len(VECTORS)
    assert (
        amplification < 3.3 and "Exchange" not in plan and plan.count("MapInArrow") == 1
    )


def test_flagged_evidence_mode_stores_neighbors_only_for_anomalies(spark, tmp_path):
    matrix = np.vstack(
        [VECTORS[0, :16] + VECTORS[:280, 16:32] / 100, VECTORS[280:, :16]]
    )
    points = make_points(session_with_scratch_dir(spark, tmp_path, MANY_TILES), matrix)
    actual = collect_as_dict(
        scores.neighbor_scores(points, points, evidence="flagged"),
        "id",
        "nearest_neighbors",
    )
    assert actual == dict(
        enumerate(
            [None] * 280 + brute_force.neighbors(matrix[280:], matrix, 10, "cosine")
        )
    )
    assert count_stored_neighbor_lists(tmp_path) == 40


def test_vector_deduplication_uses_single_sort(spark, tables):
    queries, _ = inputs.load_new_and_stored_vectors(spark, tables)
    assert (
        queries.vectors._jdf.queryExecution().executedPlan().toString().count("Sort [")
        == 1
    )
    assert queries.vectors.count() == len(VECTORS)


def test_all_pairs_search_does_not_shuffle_corpus(spark):
    points = make_points(clone_session(spark, MANY_TILES), VECTORS)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = collect_as_dict(
        joins.with_neighbors(points, points, 3, "squared_l2"), "id", "hits.id"
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.6 * VECTORS.nbytes
    assert actual == dict(
        enumerate(brute_force.neighbors(VECTORS, VECTORS, 3, "squared_l2"))
    )


def test_unique_vectors_are_neither_shuffled_nor_stored_twice(spark, tmp_path):
    bytes_before = get_shuffle_write_bytes(spark)
    points = make_points(
        session_with_scratch_dir(spark, tmp_path, MANY_TILES),
        np.vstack([VECTORS, VECTORS[:10]]),
    )
    assert (
        get_shuffle_write_bytes(spark) - bytes_before < VECTORS.nbytes / 4
        and storage_amplification(tmp_path) < 1.3
    )
    expected = [([i, 320 + i], 2) if i < 10 else ([i], 1) for i in range(320)]
    assert (
        sorted(map(tuple, points.vectors.select("ids", "weight").collect())) == expected
    )
    assert (points.distinct, points.count, points.members.count()) == (320, 330, 330)


def test_corpus_partitioning_shuffle_size_is_close_to_stored_size(spark):
    table = pa.table(
        {"id": np.arange(320), "embedding": pack(from_matrix(VECTORS.round(1)))}
    )
    corpus = (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumn(tiles.BLOCK, (col("id") % 4).cast("int"))
    )
    bytes_before = get_shuffle_write_bytes(spark)
    chunks = tiles._materialize_corpus_chunks(
        tiles.Routes(corpus, corpus, np.zeros(4), np.full(4, 80)), 80, 80
    ).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.4 * sum(
        len(chunk) for _, chunk in chunks
    )
    actual = [
        tiles._from_bytes(pa.scalar(chunk)).sort_by("id").drop_columns(tiles.BLOCK)
        for _, chunk in sorted(chunks)
    ]
    assert [chunk.to_pylist() for chunk in actual] == [
        table.to_pylist()[block::4] for block in range(4)
    ]
