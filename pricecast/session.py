"""SparkSession creation and default configuration for pricecast jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many stages are CPU-bound and benefit from parallelism even on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.checkpoint.compress": "true",
    # Let Spark clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short stages with the same plan, which should reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Store streaming state on disk in RocksDB, with a memory limit shared by all stores on an executor.
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName("pricecast")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that the user has not already set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
