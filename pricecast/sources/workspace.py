"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricecast.session import default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage and return the checkpointed copy."""
    get_checkpoint_dir(frame.sparkSession)
    # toDF assigns new expression IDs; otherwise Spark can fail to join a checkpoint to its source.
    return frame.toDF(*frame.columns).checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, which is compact and supports pruning.

    Upstream shuffles are not needed again, so Spark may clean up their files immediately.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
