"""Transformations for typed price bars and their change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pricecast.functions.prices import PRICES, finite_or_null, is_finite, is_present

BAR_FIELDS = ("symbol", "date", *PRICES)
# Sort key for the versions of a bar; the greatest value is the latest.
VERSION_COLUMNS = ("sent_at", "update_id")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({price: finite_or_null(price) for price in PRICES})


def labelled_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a symbol, a date and four finite prices, and add a direction ``label``."""
    valid_bars = bars.filter(is_present("symbol", "date") & is_finite(*PRICES))
    return valid_bars.withColumn("label", (col("close") >= col("open")).cast("int"))


def update_version() -> Column:
    """Pack an update into a struct that sorts by version, so ``max`` selects the latest."""
    return struct(*VERSION_COLUMNS, "deleted", *BAR_FIELDS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each bar, regardless of duplicates or arrival order."""
    latest = (
        with_finite_prices(updates)
        .groupBy("bar_id")
        .agg(F.max(update_version()).alias("bar"))
    )
    return latest.select("bar_id", "bar.*")


def as_bar_store(bars: DataFrame) -> DataFrame:
    """Add the metadata columns that make merging updates idempotent and order-independent.

    The store tracks each bar's version and keeps ``deleted`` bars as tombstones, so that a
    late-arriving stale update cannot overwrite a newer one.
    """
    return with_finite_prices(bars).select(
        "bar_id",
        lit(None).cast("timestamp_ntz").alias("sent_at"),
        lit(None).cast("long").alias("update_id"),
        lit(False).alias("deleted"),
        *BAR_FIELDS,
        lit("kept").alias("origin"),
    )


def get_bar_upserts(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into a bar store, with each bar's ``previous_symbol``.

    Only each bar's id, version, symbol and origin are read from the store.
    """
    existing = store.select(
        "bar_id",
        struct(*VERSION_COLUMNS).alias("held_version"),
        col("symbol").alias("previous_symbol"),
        "origin",
    )
    # A bar that was never updated has a null version, which sorts first.
    is_newer = col("held_version").isNull() | (
        struct(*VERSION_COLUMNS) > col("held_version")
    )
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        get_latest_updates(updates)
        .join(existing, "bar_id", "left")
        .filter(is_newer)
        .withColumn("origin", origin)
        .select(
            "bar_id",
            *VERSION_COLUMNS,
            "deleted",
            *BAR_FIELDS,
            "origin",
            "previous_symbol",
        )
    )


def get_active_bars(store: DataFrame) -> DataFrame:
    return store.filter(~col("deleted"))
