"""Utilities for mitigating data skew in joins with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from pricecast.sources.frames import create_small_df
from pricecast.sources.workspace import checkpoint

SALT = "_salt"
ROWS_PER_SALT = 5_000
# Key tables are collected up to MAX_LISTED_KEYS rows, broadcast up to MAX_BROADCAST_KEYS rows,
# and shuffled otherwise.
MAX_LISTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_SKETCHES = 4_096


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which size-based planning sets too low."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since all per-partition sketches are merged in a single task.

    Only the projected values are shuffled; the scan and upstream transformations keep their full
    parallelism.
    """
    exceeds_limit = df.rdd.getNumPartitions() > MAX_SKETCHES
    return df.repartition(MAX_SKETCHES) if exceeds_limit else df


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that have more than ``threshold`` rows, with their ``count``."""
    return df.groupBy(*keys).count().filter(col("count") > threshold)


def estimate_row_bytes() -> Column:
    """Estimate the size of a row in bytes, for any schema."""
    return octet_length(struct("*").cast("string"))


def broadcast_if_small(
    keys: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize a lookup table and broadcast it if it is within the row and byte limits.

    Otherwise Spark would only learn its size after shuffling the large side of the join. A larger
    table falls back to a shuffle join, where adaptive query execution can handle skew. For rows
    that hold arrays, pass ``entries_per_row`` to count elements instead of rows.
    """
    cached_df = checkpoint(keys)
    count_expr = count("*") if entries_per_row is None else F.sum(entries_per_row)
    num_entries, num_bytes = cached_df.agg(
        zeroifnull(count_expr), zeroifnull(F.sum(estimate_row_bytes()))
    ).first()
    is_small = num_entries <= MAX_BROADCAST_KEYS and num_bytes <= MAX_BROADCAST_BYTES
    return broadcast(cached_df) if is_small else cached_df


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both DataFrames for use as an additional join key.

    Hot-key rows in ``skewed_df`` are hashed by ``id_col`` into salt buckets of about
    ``rows_per_salt`` rows, and matching rows in ``other_df`` are replicated to every bucket. All
    other keys get salt 0. Triggers a Spark job to count the rows per key.
    """
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    salts_needed = ceil(col("count") / rows_per_salt).alias("_salts")
    hot_keys = find_hot_keys(skewed_df, keys, rows_per_salt).select(*keys, salts_needed)
    collected_keys = hot_keys.take(MAX_LISTED_KEYS + 1)
    if not collected_keys:
        return skewed_df.withColumn(SALT, lit(0)), other_df.withColumn(SALT, lit(0))
    if len(collected_keys) <= MAX_LISTED_KEYS:
        hot_keys = broadcast(
            create_small_df(skewed_df.sparkSession, collected_keys, hot_keys.schema)
        )
    else:
        hot_keys = broadcast_if_small(hot_keys)

    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns, salt.alias(SALT)
        )

    return (
        add_salt(skewed_df, pmod(xxhash64(id_col), num_salts)),
        add_salt(other_df, explode(sequence(lit(0), num_salts - 1))),
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys in ``skewed_df`` to avoid skew."""
    skewed_df, other_df = salt_hot_keys(
        skewed_df, other_df, keys, id_col, rows_per_salt
    )
    return skewed_df.join(other_df, [*keys, SALT], how).drop(SALT)
