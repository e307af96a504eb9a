"""Seeded random ordering, and running totals over groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, xxhash64

from pricecast.operators.ordering import unbounded_window
from pricecast.operators.skew import broadcast_if_small, task_count

RANGES_PER_TASK = 16


def draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic, uniform number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``weight`` as ``before`` and its sum as ``total``.

    The first ``order_by`` column must be uniformly distributed over [0, 1). It is bucketed into
    equal-width ranges that are sorted independently, and only one subtotal per range and group is
    accumulated across ranges. Range boundaries are fixed rather than sampled, so a recomputed task
    produces the same rows. Keys must not be null.
    """
    num_ranges = RANGES_PER_TASK * task_count(df.sparkSession)
    binned = df.withColumns(
        {"_range": floor(col(order_by[0]) * num_ranges), "_weight": weight}
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        binned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *keys,
            "_range",
            (F.sum("_size").over(group_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(unbounded_window(group_window)).alias("total"),
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_sum = F.sum("_weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return binned.join(broadcast_if_small(offsets), [*keys, "_range"]).select(
        *df.columns,
        (col("_offset") + running_sum - col("_weight")).alias("before"),
        "total",
    )
