"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. This truncates its lineage, protects it against
executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from oddspend.session import is_local, overriding, clone_session
from oddspend.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**32,
    "spark.sql.files.openCostInBytes": 2**32,
}

_Built = TypeVar("_Built")
_Kept = TypeVar("_Kept")

_local_roots: dict[str, str] = {}
_intermediate_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.applicationId not in _local_roots:
        root = f"file://{tempfile.mkdtemp(prefix='oddspend-')}"
        _local_roots[sc.applicationId] = _register_cleanup_on_exit(spark, root)
    return _local_roots[sc.applicationId]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for job output."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, **write_options: str
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the ``spark`` session for the read if provided."""
    spark = spark or df.sparkSession
    path = f"{_get_intermediate_folder(spark)}/{uuid.uuid4().hex}"
    with eager_shuffle_cleanup(df.sparkSession):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**write_options).parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_partitions(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but read each partition of ``df`` in a separate task, however small it is."""
    return materialize(df, clone_session(df.sparkSession, _TASK_PER_FILE_SETTINGS))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        fs, hadoop_path = files.get_fs_and_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        fs.delete(hadoop_path, True)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    materialized, (row_count,) = materialize_with_sums(df, lit(1))
    return materialized, row_count


def materialize_with_sums(df: DataFrame, *exprs: Column) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also return the sum of each expression, observed during the write."""
    observation = Observation()
    names = [f"sum_{i}" for i in range(len(exprs))]
    materialized = materialize(
        df.observe(
            observation, *(F.sum(expr).alias(name) for name, expr in zip(names, exprs))
        )
    )
    sums = observation.get
    return materialized, [sums.get(name) or 0 for name in names]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    scope_dir = f"{_get_intermediate_folder(spark)}/scope-{uuid.uuid4().hex}"
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize_and_clean_up(
    spark: SparkSession,
    build: Callable[[], _Built],
    store: Callable[[_Built], _Kept] = materialize,
) -> _Kept:
    """Store the result of ``build``, then delete the intermediate tables that ``build`` materialized."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each write in the block completes, rather than at the next garbage collection.

    Peak disk usage is then that of the job's largest step instead of the sum of all steps.
    """
    return overriding(spark, _SHUFFLE_CLEANUP, "true")


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Use zstd compression and smaller Arrow batches for actions on multi-kilobyte rows, such as vectors."""
    with overriding(spark, _PARQUET_CODEC, "zstd"), overriding(
        spark, _BATCH_BYTES, "8m"
    ):
        yield


def _get_intermediate_folder(spark: SparkSession) -> str:
    if scope_dir := _scoped_folder.get():
        return scope_dir
    cache_key = (spark.sparkContext.applicationId, get_scratch_root(spark))
    if cache_key not in _intermediate_folders:
        _intermediate_folders[cache_key] = _register_cleanup_on_exit(
            spark, new_scratch_path(spark, "intermediate")
        )
    return _intermediate_folders[cache_key]


def _register_cleanup_on_exit(spark: SparkSession, new_dir: str) -> str:
    fs, hadoop_path = files.get_fs_and_path(spark, new_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_dir
