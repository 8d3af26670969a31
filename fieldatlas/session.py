"""Spark session tuned for these jobs. Their results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from fieldatlas.storage import is_local_mode

# Settings that must be applied before Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Before Java 18, the locale determines the charset Spark uses to decode VARIANT strings.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    # Recording a Python call site for every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the deployment has not set them.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Files can decompress to many times their size, so the static broadcast threshold is lower
    # than the adaptive one, which uses runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Catalog text compresses more than 10x, so even small partitions are expensive to process.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A payload or seen-in list can be megabytes, and the default batch size is 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# The streams keep every ID they have seen in state, which quickly outgrows the heap on a cluster.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("fieldatlas")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in (_DEFAULT_SETTINGS | _get_shuffle_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle settings, plus the RocksDB state store settings on a cluster.

    On a cluster, shuffles start with many partitions and AQE coalesces the small ones.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return {"spark.sql.shuffle.partitions": str(n_cores)}
    initial_partitions = str(max(1024, 8 * n_cores))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": initial_partitions,
        **ROCKSDB_STATE_SETTINGS,
    }
