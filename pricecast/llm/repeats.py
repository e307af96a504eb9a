"""Key salting for identical rows, which a content hash alone cannot spread across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from pricecast.operators.skew import broadcast_if_small, find_hot_keys, task_count
from pricecast.sources.workspace import checkpoint_to_parquet

MAX_COPIES = 1_000


def rekey_skewed_duplicates(df: DataFrame) -> DataFrame:
    """Assign a distinct ``key`` to each copy of a row that occurs more than ``MAX_COPIES`` times.

    The input ``key`` is a hash of the row. Duplicates are counted and regenerated from a single
    copy, so the salted keys do not depend on the input partitioning and no task holds all copies.
    Other rows are unchanged.
    """
    hot_keys = broadcast_if_small(find_hot_keys(df, ["key"], MAX_COPIES))
    if hot_keys.isEmpty():
        return df
    chunk_starts = sequence(lit(0), col("count") - 1, lit(MAX_COPIES))
    copy_indices = sequence("_first", least(col("_first") + MAX_COPIES, "count") - 1)
    salted = (
        df.join(hot_keys, "key")
        .dropDuplicates(["key"])
        .withColumn("_first", explode(chunk_starts))
        .repartition(task_count(df.sparkSession), "key", "_first")
        .withColumn("_copy", explode(copy_indices))
        .withColumn("key", xxhash64("key", "_copy"))
    )
    return df.join(hot_keys, "key", "anti").unionByName(
        checkpoint_to_parquet(salted.select(df.columns))
    )
