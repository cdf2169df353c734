"""SparkSession configuration for the jobs, and a helper for running Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Streaming state holds every ID seen so far, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stages and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, tasks run in the driver JVM, so tune it for throughput.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Maps (session, config key) to (original value, number of active overrides).
_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName("oddspend").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    # Apply legacy flags first, since one of them controls whether Spark core configs can be set.
    for name, value in [
        *sorted(inherited, key=lambda item: ".legacy." not in item[0]),
        *settings.items(),
    ]:
        session.conf.set(name, str(value))
    return session


@contextmanager
def overriding(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. If contexts overlap, the last to exit restores the original."""
    with _overrides_lock:
        original_value, ref_count = _overrides.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, value)
        _overrides[spark, name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _overrides.pop((spark, name))
            if ref_count > 1:
                _overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent actions concurrently to use idle cores, and return their results in order.

    If one fails, the others still run to completion before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return tuple(future.result() for future in futures)
