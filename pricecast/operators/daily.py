"""Aggregate raw price rows, bars or ticks into one row of features per day.

``keys`` names the columns that identify a series, such as ``["symbol"]``. Without keys, all rows
form a single market-wide series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode_outer,
    greatest,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    to_date,
    try_divide,
    when,
)

from pricecast.functions.arrays import filter_names
from pricecast.functions.parsing import FIELDS, is_malformed, is_missing, parse_field
from pricecast.functions.prices import (
    PRICES,
    close_open_spread,
    direction_label,
    finite_or_null,
    high_low_spread,
    is_finite,
    is_present,
)
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_choice, require_columns

SPREADS = ("close_open", "high_low")


def project_ohlc(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the key, date and OHLC columns, raising an error if any is missing."""
    require_columns(raw, [*keys, *FIELDS])
    return raw.select(*keys, *FIELDS)


def cast_prices(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Parse the date and price strings. Missing fields become null; malformed ones do too, or fail
    the job with ``on_error="raise"``."""
    require_choice("on_error", on_error, ("null", "raise"))
    require_columns(raw, FIELDS)

    def cast_field(name: str) -> Column:
        if on_error == "null":
            return parse_field(name)
        parse_error = raise_error(concat(lit(f"malformed {name}: "), name))
        return when(is_malformed(name), parse_error).otherwise(parse_field(name))

    return raw.withColumns({name: cast_field(name) for name in FIELDS})


def malformed_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows that fail to parse, listing the invalid fields in ``malformed_fields``."""
    malformed = raw.filter(is_malformed(*FIELDS))
    return malformed.withColumn("malformed_fields", filter_names(FIELDS, is_malformed))


def daily_mean(bars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of each price and the row count ``n_rows`` per series and date.

    A missing price is ignored only in its own column. Rows without a key or date are dropped.
    """
    # Filtering on the date directly would be pushed down below parsing and parse each date twice.
    return (
        bars.filter(is_present(*keys))
        .groupBy(*keys, "date")
        .agg(*_price_means(), count("date").alias("n_rows"))
        .filter(col("n_rows") > 0)
    )


def daily_totals(bars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily price sums, counts and ``n_rows``. Unlike means, these totals are additive."""
    sums = [F.sum(finite_or_null(price)).alias(f"{price}_sum") for price in PRICES]
    counts = [count(finite_or_null(price)).alias(f"{price}_count") for price in PRICES]
    totals = bars.groupBy(*keys, "date").agg(
        *sums, *counts, count("date").alias("n_rows")
    )
    return totals.filter(col("n_rows") > 0)


def means_from_totals() -> list[Column]:
    """Return aggregate expressions that combine ``daily_totals`` rows into OHLC means."""
    return [try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_count")).alias(p) for p in PRICES]


def drop_incomplete(daily: DataFrame) -> DataFrame:
    """Drop days missing any OHLC mean. Partial input rows can still aggregate to a complete day."""
    return daily.dropna(subset=list(PRICES))


def with_spreads(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {"close_open": close_open_spread(), "high_low": high_low_spread()}
    )


def with_direction(daily: DataFrame) -> DataFrame:
    """Add ``label``, the same-day price direction."""
    return daily.withColumn("label", direction_label("close_open"))


def daily_features(bars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate typed bars into daily OHLC means and their spreads, dropping incomplete days."""
    return (
        daily_mean(bars, keys)
        .drop("n_rows")
        .transform(drop_incomplete)
        .transform(with_spreads)
    )


def daily_features_and_malformed(
    raw: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute ``daily_features`` and ``malformed_rows`` in a single scan of a raw export.

    A malformed row counts towards its day as usual, and a copy passes through the same aggregation
    as a separate group. Identical malformed rows are thus deduplicated and counted in ``copies``.
    """
    require_columns(raw, [*keys, *FIELDS])
    raw_row = col("_text")
    has_error = greatest(
        *[col(name).isNull() & ~is_missing(name, raw_row) for name in FIELDS]
    )
    aggregated = checkpoint(
        cast_prices(raw.withColumn("_text", struct("*")))
        .withColumn("_text", explode_outer(when(has_error, array(lit(None), raw_row))))
        .groupBy(*keys, "date", "_text")
        .agg(*_price_means(), count("*").alias("copies"))
    )
    daily = aggregated.filter(raw_row.isNull() & is_present(*keys, "date")).select(
        *keys, *FIELDS
    )
    malformed = malformed_rows(
        aggregated.filter(raw_row.isNotNull()).select("_text.*", "copies")
    )
    return with_spreads(drop_incomplete(daily)), malformed


def order_by_date(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return daily.orderBy(*keys, "date")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(is_present("ts") & is_finite("price"))


def ticks_to_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per calendar day. ``min_by`` and ``max_by`` avoid collecting a day's ticks."""
    sort_key = struct("ts", "tick_id")
    return (
        filter_valid_ticks(ticks)
        .groupBy(to_date("ts").alias("date"))
        .agg(
            min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", sort_key).alias("close"),
            count("*").alias("ticks"),
        )
    )


def _price_means() -> list[Column]:
    return [avg(finite_or_null(price)).alias(price) for price in PRICES]
