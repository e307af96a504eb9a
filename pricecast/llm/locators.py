"""Look up Parquet rows by file path and row index without shuffling the source data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint, new_scratch_path

# A Spark bitmap covers this many rows in 4 KB, so one batch of bitmaps takes about 16 MB.
BITMAP_ROWS = 32_768
BITMAPS_PER_WAVE = 4_096


def locator(scan_df: DataFrame) -> Column:
    """Return a struct of the source ``file`` and row ``index`` for each row of a Parquet scan."""
    metadata = scan_df.metadataColumn("_metadata")
    file = metadata["file_path"].alias("file")
    index = metadata["row_index"].alias("index")
    return struct(file, index).alias("locator")


def join_row_flags(scan_df: DataFrame, flags_df: DataFrame) -> list[DataFrame]:
    """Join flags to a scan and return the rows with any flag set, in one or more batches.

    Both inputs need a ``locator`` column, and all other columns of ``flags_df`` must be boolean.
    Each flag is broadcast as one bit per row. Files are hashed into enough batches to keep each
    broadcast small. A batch opens only its own files, so each file is read once at any scale.
    """
    flag_names = flags_df.drop("locator").columns
    block_key = struct(
        "locator.file", expr(f"locator.index div {BITMAP_ROWS} as number")
    )
    bit_index = col("locator.index") % BITMAP_ROWS
    bitmap_aggs = [
        bitmap_construct_agg(when(col(name), bit_index)).alias(name)
        for name in flag_names
    ]
    bitmaps_df = checkpoint(
        flags_df.groupBy(block_key.alias("_block")).agg(*bitmap_aggs)
    )
    n_batches = math.ceil(bitmaps_df.count() * len(flag_names) / BITMAPS_PER_WAVE) or 1

    def join_batch(batch_id: int) -> DataFrame:
        in_batch = pmod(xxhash64("_block.file"), lit(n_batches)) == batch_id
        return (
            scan_df.withColumn("_block", block_key)
            .filter(in_batch)
            .join(broadcast_if_small(bitmaps_df.filter(in_batch)), "_block")
            .select(
                *scan_df.columns,
                *(_is_bit_set(name, bit_index).alias(name) for name in flag_names),
            )
            .filter(reduce(or_, map(col, flag_names)))
        )

    return [join_batch(batch_id) for batch_id in range(n_batches)]


def write_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append batches to one table sequentially, so their broadcasts are not all needed at once."""
    spark = batches[0].sparkSession
    output_path = new_scratch_path(spark)
    for batch_df in batches:
        batch_df.write.mode("append").parquet(output_path)
    return spark.read.schema(batches[0].schema).parquet(output_path)


def _is_bit_set(bitmap_col: str, bit_index: Column) -> Column:
    byte = substring(bitmap_col, (shiftright(bit_index, 3) + 1).cast("int"), 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")) == 1
    )
