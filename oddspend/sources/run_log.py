"""Metrics for scoring runs: stage durations, result counts and host resource usage."""

from __future__ import annotations

import os
import shutil
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.times import utc_now
from oddspend.operators.relational import literal_table
from oddspend.sources import schemas
from oddspend.sources.table import Table


class RunLog:
    """A table with one record per run, keyed by a sequential ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._records = Table(spark, path, schema=schemas.RUN_METRICS)

    def start_from(self, records: DataFrame) -> RunLog:
        """Backfill records from earlier runs. Subsequent calls are no-ops."""
        self._records.add(records.to(self.read().schema.toNullable()), "earlier")
        return self

    def read(self) -> DataFrame:
        return self._records.read()

    def last_run_id(self) -> int:
        return (
            (self.read().agg(F.max("run_id")).first()[0] or 0)
            if self._records.count()
            else 0
        )

    def add(self, metrics: Mapping[str, float], batch_id: str = "") -> None:
        """Append a run record. Rerunning a batch with the same ``batch_id`` does not add a duplicate."""
        record = {"run_id": self.last_run_id() + 1, "recorded_at": utc_now(), **metrics}
        self._records.add(
            literal_table(self._records.spark, [record], schemas.RUN_METRICS), batch_id
        )

    def tidy(self) -> None:
        self._records.tidy()


class RunTimer:
    """Captures host resource usage at creation and tracks elapsed time from that point."""

    def __init__(self):
        self._started = time.monotonic()
        self._measured = get_host_load()

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        start_time = time.monotonic()
        yield
        self._measured[f"{name}_time"] = time.monotonic() - start_time

    def readings(
        self, transactions: int, anomalies: int, alerts: int
    ) -> dict[str, float]:
        counts = {
            "transactions_processed": transactions,
            "anomalies_detected": anomalies,
            "alerts_generated": alerts,
        }
        return {
            **self._measured,
            **counts,
            "total_time": time.monotonic() - self._started,
        }


def get_host_load() -> dict[str, float]:
    """Return disk, CPU and memory usage percentages for the driver host, where the OS exposes them."""
    disk = shutil.disk_usage(".")
    meminfo_path = Path("/proc/meminfo")
    usage = {"disk_usage_percent": 100 * disk.used / disk.total}
    if hasattr(os, "getloadavg"):
        usage["cpu_percent"] = min(100.0, 100 * os.getloadavg()[0] / os.cpu_count())
    if meminfo_path.exists():
        meminfo = {
            name: int(size)
            for name, size, *_ in map(str.split, meminfo_path.read_text().splitlines())
        }
        usage["memory_percent"] = (
            100 - 100 * meminfo["MemAvailable:"] / meminfo["MemTotal:"]
        )
    return usage
