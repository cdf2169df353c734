"""Base classes for streaming jobs: the file source, exactly-once batch processing, and table replay.

A job reads Parquet files from a landing directory. Each delivery of files must land atomically and in arrival
order; results are then independent of micro-batch boundaries. Every output table records the names of its
committed batches, so a batch that Spark retries after a failure is not written twice. Every few batches, a
job compacts its tables' small parts and deletes the parts it has superseded.

Setting ``spark.oddspend.maxBatchBytes`` splits a backlog into batches of that size. A batch may then end
partway through a delivery, so the individual files must also have been written in arrival order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from oddspend.operators.ordering import split_into_range_batches
from oddspend.sources import schemas
from oddspend.sources.scratch import materialize, scratch_scope
from oddspend.sources.table import Table

MAX_BATCH_BYTES = "spark.oddspend.maxBatchBytes"

_MAINTENANCE_INTERVAL_BATCHES = 8


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart."""

    schema: str
    arrival_order: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[Table] = []

    def start(self, landing_path: str, **trigger) -> StreamingQuery:
        """Start the stream. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.read(landing_path)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, landing_path: str) -> None:
        """Process all currently available files, then stop."""
        self.start(landing_path, availableNow=True).awaitTermination()

    def replay(self, df: DataFrame, num_deliveries: int = 2) -> None:
        """Replay ``df`` through the job in arrival order, restarting the stream between deliveries."""
        landing_path = f"{self.folder}/landing"
        for delivery in split_into_range_batches(
            df, self.arrival_order[0], num_deliveries
        ):
            delivery.write.mode("append").parquet(landing_path)
            self.catch_up(landing_path)
        self.finish()

    def read(self, landing_path: str) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .options(**self.source_options())
            .parquet(landing_path)
        )

    def source_options(self) -> dict[str, str]:
        max_bytes = self.spark.conf.get(MAX_BATCH_BYTES, None)
        return {"recursiveFileLookup": "true"} | (
            {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        )

    @abstractmethod
    def process(self, df: DataFrame, batch: str) -> None:
        """Process one micro-batch. Implementations must pass ``batch`` to every write."""

    def finish(self) -> None:
        """Flush any buffered rows. Call this only when no more input will arrive."""

    def tidy(self) -> None:
        """Run table maintenance to bound disk usage. All stored batches are committed when this is called."""
        for table in self._tables:
            table.tidy()

    def table(self, name: str, **options) -> Table:
        self._tables.append(Table(self.spark, f"{self.folder}/{name}", **options))
        return self._tables[-1]

    def receive(self, micro_batch: DataFrame) -> DataFrame:
        """Materialize the micro-batch once and return it in the job's session, which uses adaptive query execution."""
        return materialize(micro_batch, self.spark)

    def _run_batch(self, micro_batch: DataFrame, batch_id: int) -> None:
        batch = f"batch_{batch_id}"
        is_maintenance_due = (batch_id + 1) % _MAINTENANCE_INTERVAL_BATCHES == 0
        with scratch_scope(self.spark):
            if is_maintenance_due and not any(
                table.has(batch) for table in self._tables
            ):
                self.tidy()
            self.process(self.receive(micro_batch), batch)


class DeduplicationJob(StreamJob):
    """A job that flags the first occurrence of each ``identity`` key as ``is_first``, with no state expiry.

    Spark's state store tracks the earliest arrival position per key. Unlike ``dropDuplicates``, this picks the
    earliest row within a batch, retains the duplicates, and pre-aggregates hot keys before the shuffle.
    """

    schema = schemas.INBOX
    arrival_order = ("received_at", "arrival_no")
    identity = "transaction_id"

    def read(self, landing_path: str) -> DataFrame:
        df = super().read(landing_path)
        earliest = df.groupBy(self.identity).agg(
            F.min(struct(*self.arrival_order)).alias("_earliest")
        )
        return df.unionByName(earliest.select("_earliest"), allowMissingColumns=True)

    def receive(self, micro_batch: DataFrame) -> DataFrame:
        records_and_state = super().receive(micro_batch)
        records = records_and_state.filter("_earliest is null").drop("_earliest")
        earliest = records_and_state.filter("_earliest is not null").select(
            "_earliest.*", lit(True).alias("is_first")
        )
        flagged = records.join(earliest, list(self.arrival_order), "left").fillna(
            False, ["is_first"]
        )
        return flagged.select(*records.columns, "is_first")
