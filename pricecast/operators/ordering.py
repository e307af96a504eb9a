"""Rank rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pricecast.operators.skew import broadcast_if_small, find_hot_keys
from pricecast.sources.frames import create_small_df
from pricecast.sources.workspace import checkpoint

MAX_WINDOW_ROWS = 16_384


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the whole partition.

    Keeping the ordering lets Spark merge it with other windows over the same spec.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Add ``idx``, each row's 0-based position within its group, and ``n``, the group's size.

    A window sorts a whole group in one task, so it is used only if there are no hot keys, or if
    group sizes are ``bounded``, as in a daily series. Otherwise the rows are range-partitioned, so
    that a large group spans many partitions, and offsets are computed from the row count of each
    partition and group. Keys must not be null, and ``order`` should have no ties.
    """
    if bounded or (keys and find_hot_keys(rows, keys, MAX_WINDOW_ROWS).isEmpty()):
        window = Window.partitionBy(*keys).orderBy(*order)
        idx = row_number().over(window).cast("long") - 1
        return rows.withColumns(
            {"idx": idx, "n": F.count("*").over(unbounded_window(window))}
        )

    sort_cols = [*keys, *order]
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy(*keys, "_part").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    offsets_df = (
        _partition_offsets_by_key(partition_stats_df, keys)
        if keys
        else _partition_offsets(partition_stats_df)
    )
    return partitioned_df.join(offsets_df, [*keys, "_part"]).select(
        *rows.columns, (col("_row") + col("_offset")).alias("idx"), "n"
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    Spark also applies this limit before the shuffle, so a hot key shuffles at most ``count``
    rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def _partition_offsets(partition_stats_df: DataFrame) -> DataFrame:
    """Compute the offsets that convert row ids to positions. Collects one row per partition."""
    stats = sorted(partition_stats_df.collect())
    *start_positions, n = accumulate((size for _, size, _ in stats), initial=0)
    rows = [
        (partition_id, start - first_id, n)
        for (partition_id, _, first_id), start in zip(stats, start_positions)
    ]
    return broadcast(
        create_small_df(
            partition_stats_df.sparkSession, rows, "_part int, _offset long, n long"
        )
    )


def _partition_offsets_by_key(
    partition_stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``_partition_offsets`` per group. The table grows with the keys, so it stays distributed."""
    window = Window.partitionBy(*keys).orderBy("_part")
    offset = F.sum("_size").over(window) - col("_size") - col("_first")
    n = F.sum("_size").over(unbounded_window(window))
    return broadcast_if_small(
        partition_stats_df.select(*keys, "_part", offset.alias("_offset"), n.alias("n"))
    )
