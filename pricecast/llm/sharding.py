"""Shard a corpus by proportional stratified interleaving, preserving its source mix per shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from pricecast.llm.prefix_sums import draw, with_running_total
from pricecast.llm.repeats import rekey_skewed_duplicates
from pricecast.validation import require_positive_ints


def assign_shards(
    docs: DataFrame, shards: int, strata: Sequence[str] = ("source",), seed: int = 23
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position in its shard.

    The rows of each stratum are shuffled by a seeded hash and ranked. Row r of n gets the
    fractional rank (r + phase) / n, which spreads every stratum evenly over [0, 1). All rows are
    sorted by this rank and split into shards whose row counts differ by at most one. Each shard,
    and each range of slots within it, therefore has the same mix as the corpus. The phase is
    random per stratum; otherwise all single-row strata would land in the middle shard.

    Null forms its own stratum. Entire rows are hashed, so rows with a null or duplicate id are
    distributed too, and identical rows each get a slot. With fewer rows than shards, some shards
    are empty. Empty input yields no rows. Existing ``shard`` and ``slot`` columns are replaced.
    """
    require_positive_ints(shards=shards)
    docs = docs.drop("shard", "slot")
    packed = docs.select(struct(*strata).alias("stratum"), struct("*").alias("row"))
    keyed = rekey_skewed_duplicates(
        packed.withColumn("key", xxhash64(col("row").cast("string")))
    )
    shuffled = keyed.withColumn("draw", draw(seed, "key"))
    ranked = with_running_total(shuffled, ["stratum"], ["draw", "key"], lit(1))

    fractional_rank = (col("before") + draw(seed, "stratum")) / col("total")
    with_fraction = ranked.select(fractional_rank.alias("fraction"), "stratum", "row")
    interleaved = with_running_total(with_fraction, [], ["fraction", "stratum"], lit(1))

    shard_expr = f"before * {shards} div total"
    shard_start_expr = f"(({shard_expr}) * total + {shards - 1}) div {shards}"
    return interleaved.select(
        "row.*",
        expr(shard_expr).cast("int").alias("shard"),
        expr(f"before - {shard_start_expr}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories, with files ordered by slot.

    A shard may span multiple files and tasks. Fails if ``path`` already exists.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
