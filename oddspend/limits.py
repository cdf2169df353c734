"""Size limits that control how work is partitioned. They affect execution plans, never results.

Each limit is a Spark configuration property and can be tuned with ``--conf``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Approximate minimum number of rows per slice when partitioning ordered data.
SLICE_ROWS = Limit("spark.oddspend.sliceRows", 16_384)
# Approximate maximum number of vectors a search task holds from each side.
TILE_ROWS = Limit("spark.oddspend.tileRows", 32_768)
# Approximate maximum number of vectors a search task unpacks and compares at a time.
CHUNK_ROWS = Limit("spark.oddspend.pieceRows", 8_192)
# Maximum number of distinct query vectors to broadcast. Broadcasting avoids shuffling the searched table.
BROADCAST_QUERIES = Limit("spark.oddspend.broadcastQueries", 16_384)
# Maximum size in bytes (vectors and ids) of a cached index. Unlimited by default because the cache spills to disk.
RESIDENT_BYTES = Limit("spark.oddspend.residentBytes", 2**63 - 1)
# Centroids are broadcast, so training more than this many is rejected. The default supports 17 billion vectors.
BROADCAST_CENTROIDS = Limit("spark.oddspend.broadcastCentres", 131_072)
# Pair count above which an exact search first prunes candidate pairs using distance bounds.
UNPRUNED_PAIRS = Limit("spark.oddspend.unprunedPairs", 40_000_000_000)
# Pruning replicates more rows, so it is skipped if more than this percentage of pairs would remain.
PRUNED_PERCENT = Limit("spark.oddspend.prunedPercent", 60)
# Maximum number of narrow rows processed at once by a non-parallelizable step, such as a time-ordered scan.
TASK_ROWS = Limit("spark.oddspend.taskRows", 1_000_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
