"""Spark session defaults for the pipeline.

Trading days are exchange-local calendar dates and every timestamp column is
a UTC wall clock, so the session time zone is pinned to UTC.  ANSI mode makes
casts that do not fit their type fail instead of silently producing null,
which the load's abort-on-error behaviour relies on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps state for every (ticker, day) key; RocksDB
    # keeps that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tickwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's defaults.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int,
                 target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Sizing for a cluster run over ``input_bytes`` of raw Parquet.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least twice the task slots); adaptive execution then coalesces
    small partitions and splits skewed ones.  Scan splits use the same
    target, and the broadcast threshold stays small enough that only
    dimension-sized tables are broadcast.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
