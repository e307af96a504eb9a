"""Indexing, scaling and windowing for a series that is too long for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from pricecast.functions.prices import scaled
from pricecast.operators.ordering import with_position
from pricecast.operators.series import WINDOW_LENGTH, sliding_windows
from pricecast.operators.splits import TEST_FRACTION, chrono_split

BLOCK_ROWS = 4_000


def scaled_long_series(
    df: DataFrame, order: Sequence[str], price: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``idx``, price bounds ``lo`` and ``hi``, the min-max scaled ``value`` and ``split``."""
    lo, hi = df.agg(F.min(price), F.max(price)).first()
    return (
        with_position(df, [], order)
        .withColumns({"lo": lit(lo).cast("double"), "hi": lit(hi).cast("double")})
        .withColumn("value", scaled(price))
        .transform(chrono_split, test_share)
    )


def long_sliding_windows(
    series: DataFrame,
    length: int = WINDOW_LENGTH,
    horizon: int = 1,
    from_target: Sequence[str] = (),
) -> DataFrame:
    """Compute labelled ``sliding_windows`` by partitioning the series into overlapping blocks.

    Each block overlaps the next by just enough rows to complete its own windows. A window that
    starts in the overlap is incomplete in that block, so no duplicates are produced.
    """
    overlap = length - 1 + horizon
    block_size = max(BLOCK_ROWS, overlap)
    block_id = expr(f"idx div {block_size}")
    in_overlap = (col("idx") % block_size < overlap) & (block_id > 0)
    block_ids = when(in_overlap, array(block_id, block_id - 1)).otherwise(
        array(block_id)
    )
    return sliding_windows(
        series.withColumn("_block", explode(block_ids)),
        ["_block"],
        length,
        horizon,
        from_target=from_target,
        order="idx",
    ).drop("_block")
