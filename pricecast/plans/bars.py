"""Jobs that apply the change feed to the stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, struct, when

from pricecast.functions.prices import (
    PRICES,
    TOLERANCE,
    difference,
    direction_label,
    finite_or_null,
    is_finite,
    is_present,
)
from pricecast.operators.bars import (
    BAR_FIELDS,
    as_bar_store,
    get_bar_upserts,
    get_active_bars,
    get_latest_updates,
)
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs


def bars_apply_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the ``bars`` table.

    The table is initialized from ``price_bars``. A merge writes only the changed bars and ignores
    updates that are not newer than the stored version.
    """
    table = Outputs(spark, out_dir).table("bars", ["bar_id"])
    stored_bars = table.read_or_build(
        lambda: as_bar_store(read_table(spark, data_dir, "price_bars"))
    )
    changes = get_bar_upserts(stored_bars, read_table(spark, data_dir, "bar_updates"))
    table.upsert(changes.select(*stored_bars.columns))
    return get_active_bars(table.read()).select("bar_id", *BAR_FIELDS, "origin")


def daily_features_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (symbol, date) pairs that the change feed adds, removes or changes.

    Models trained on these days are stale. A single aggregation computes the daily averages both
    before and after the updates.
    """
    bars = read_table(spark, data_dir, "price_bars")
    updates = read_table(spark, data_dir, "bar_updates")
    superseded_ids = updates.select("bar_id").distinct().withColumn("new", lit(False))
    stored_bars = bars.join(superseded_ids, "bar_id", "left").fillna({"new": True})
    incoming_bars = get_active_bars(get_latest_updates(updates)).withColumn(
        "new", lit(True)
    )
    versions = stored_bars.select(
        *BAR_FIELDS, "new", lit(True).alias("old")
    ).unionByName(incoming_bars.select(*BAR_FIELDS, "new", lit(False).alias("old")))

    def average_if_complete(version_col: str) -> Column:
        means = [
            avg(when(col(version_col), finite_or_null(p))).alias(p) for p in PRICES
        ]
        return when(is_finite(*means), struct(*means)).alias(version_col)

    old, new = col("old"), col("new")
    max_abs_diff = greatest(*[F.abs(new[price] - old[price]) for price in PRICES])
    change_type = (
        when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(max_abs_diff > TOLERANCE, "changed")
    )
    return (
        versions.filter(is_present("symbol", "date"))
        .groupBy("symbol", "date")
        .agg(average_if_complete("old"), average_if_complete("new"))
        .filter(change_type.isNotNull())
        .select(
            "symbol",
            "date",
            change_type.alias("change"),
            old["close"].alias("old_close"),
            new["close"].alias("new_close"),
            direction_label(difference(old["close"], old["open"])).alias("old_label"),
            direction_label(difference(new["close"], new["open"])).alias("new_label"),
        )
    )
