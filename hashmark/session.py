"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_DEFAULTS = {
    # Recording the Python call site of each expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two let iterations, micro-batches and restarted streams reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
RUNTIME_DEFAULTS = {
    # The time zone only affects how timestamps are displayed and exported, not the results.
    "spark.sql.session.timeZone": "UTC",
    # Otherwise a skewed join key stays in one task whenever a downstream operator could reuse the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution (AQE) also resize the partitions of cached micro-batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# At planning time, Spark estimates sizes from compressed file bytes, and quotes compress about 100x.
# Broadcast only tiny inputs based on that estimate; AQE decides the rest from runtime statistics.
BROADCAST_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}
# Spark sizes tasks by compressed bytes, and these rows grow about 30x when sorted or aggregated.
TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Spark's 256 MB default would leave millions of quotes for a popular game in a single join task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}
STORED_BYTES_PER_PARTITION = 4 * 2**20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the last auto-tuned partition count, to distinguish it from a user override.
AUTO_TUNED_PARTITIONS = "spark.hashmark.chosenPartitionNum"
# In local mode, opening a file or starting a task is cheap, and smaller splits keep all cores busy.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("hashmark").config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the job defaults to an existing session without overriding user settings."""
    defaults = RUNTIME_DEFAULTS | TASK_SIZE_DEFAULTS
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS
    if all(spark.conf.get(key, None) is None for key in BROADCAST_DEFAULTS):
        defaults |= BROADCAST_DEFAULTS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit a Parquet table of this size, unless the user set it.

    AQE can coalesce small partitions, but cannot split those of an aggregation.
    """
    current_count = spark.conf.get(INITIAL_PARTITIONS, None)
    target_count = stored_bytes // STORED_BYTES_PER_PARTITION
    can_auto_tune = current_count in (None, spark.conf.get(AUTO_TUNED_PARTITIONS, None))
    if can_auto_tune and target_count > int(
        current_count or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for key in (INITIAL_PARTITIONS, AUTO_TUNED_PARTITIONS):
            spark.conf.set(key, str(target_count))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each action needs its own copy of the local properties, where Spark stores the query execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
