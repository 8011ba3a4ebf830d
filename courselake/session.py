"""SparkSession builder with the recommended settings for these jobs.

Results do not depend on these settings: every job also runs on a caller-provided session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The raw text is highly compressible, so even 1 MB of shuffle data is a lot of work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or a streaming micro-batch generates more classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, and flattening a wide payload can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state is unbounded, so store it in RocksDB on executor disks and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended defaults."""
    builder = SparkSession.builder.appName("courselake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
