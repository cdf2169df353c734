"""Spark settings that force large-scale code paths on test inputs of a few hundred rows."""

from oddspend import limits

TIGHT_LIMITS = {
    limits.SLICE_ROWS.setting: 16,
    limits.TILE_ROWS.setting: 40,
    limits.BROADCAST_QUERIES.setting: 0,
    limits.UNPRUNED_PAIRS.setting: 0,
    limits.PRUNED_PERCENT.setting: 100_000,
    limits.TASK_ROWS.setting: 60,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    "spark.sql.session.timeZone": "America/New_York",
}


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle write bytes of a local Spark session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()
