"""Jobs that build daily feature tables and data quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)

from pricecast.functions.arrays import filter_names
from pricecast.functions.parsing import FIELDS, is_malformed, is_missing, is_valid
from pricecast.functions.prices import PRICES
from pricecast.operators.daily import (
    SPREADS,
    cast_prices,
    daily_features_and_malformed,
    order_by_date,
    project_ohlc,
    ticks_to_bars,
    with_direction,
    with_spreads,
)
from pricecast.operators.skew import broadcast_if_small
from pricecast.plans.inputs import SYMBOL
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint


def typed_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row of the raw export and list its malformed fields, for row-level use."""
    raw_df = project_ohlc(read_table(spark, data_dir, "price_rows"), SYMBOL)
    return cast_prices(
        raw_df.withColumn("malformed_fields", filter_names(FIELDS, is_malformed))
    )


def daily_market_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Aggregate the raw export into market-wide daily average prices and spreads.

    Overwrites the ``quarantine`` and ``daily`` tables, with ``daily`` sorted by date. Malformed
    fields are treated as missing, or fail the job if ``strict`` is set.
    """
    raw_df = read_table(spark, data_dir, "price_rows")
    outputs = Outputs(spark, out_dir)
    return outputs.table("daily").replace(
        order_by_date(_build_validated_daily_features(raw_df, (), outputs, strict))
    )


def daily_symbol_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: Sequence[str] = SYMBOL,
    strict: bool = False,
) -> DataFrame:
    """Aggregate the raw export into daily features with a direction label, per instrument.

    ``keys`` names the columns that identify a series. Overwrites ``quarantine`` and ``daily``.
    """
    raw_df = read_table(spark, data_dir, "price_rows")
    outputs = Outputs(spark, out_dir)
    return outputs.table("daily").replace(
        with_direction(_build_validated_daily_features(raw_df, keys, outputs, strict))
    )


def ticks_to_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate index ticks into the labelled daily features used by both models."""
    bars = ticks_to_bars(read_table(spark, data_dir, "index_ticks"))
    return with_direction(with_spreads(bars)).select(
        "date", *PRICES, *SPREADS, "label", "ticks"
    )


def price_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and malformed fields per instrument, with a sample malformed value.

    Averaging silently skips invalid fields, so use this report to detect a broken source.
    """

    def get_field_error(field: str) -> Column:
        """Return null if the field is valid, an empty string if missing, or the malformed text."""
        error_value = when(is_missing(field), "").otherwise(col(field))
        return when(~is_valid(field), error_value).alias(field)

    def summarize_field(field: str) -> Column:
        error_value = col(field)
        conditions = {
            "n_valid": error_value.isNull(),
            "n_missing": error_value == "",
            "n_malformed": error_value != "",
        }
        counts = [
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
        example = F.min(when(error_value != "", error_value)).alias("example")
        return struct(lit(field).alias("field"), *counts, example)

    # min() on a string column forces a sort-based aggregation. Counting needs no sort, so
    # pre-aggregate rows with identical errors to reduce the sort input.
    return (
        read_table(spark, data_dir, "price_rows")
        .groupBy("symbol", *map(get_field_error, FIELDS))
        .count()
        .groupBy("symbol")
        .agg(array(*map(summarize_field, FIELDS)).alias("fields"))
        .select("symbol", inline("fields"))
    )


def dropped_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (symbol, date) pairs where a price column has no valid values.

    ``market_too`` flags dates that are also incomplete at the market level.
    """
    bars = cast_prices(project_ohlc(read_table(spark, data_dir, "price_rows"), SYMBOL))
    missing_prices = filter_names(PRICES, lambda price: count(price) == 0)
    # Find incomplete days at both levels in one scan; only this small result is checkpointed
    # and joined.
    gaps = checkpoint(
        bars.groupingSets([["symbol", "date"], ["date"]], "symbol", "date")
        .agg(
            count("date").alias("n_rows"),
            missing_prices.alias("lacking"),
            (grouping("symbol") == 1).alias("market_too"),
        )
        .filter((col("n_rows") > 0) & (size("lacking") > 0))
    )
    market_gaps = broadcast_if_small(
        gaps.filter("market_too").select("date", "market_too")
    )
    return (
        gaps.filter(col("symbol").isNotNull())
        .drop("market_too")
        .join(market_gaps, "date", "left")
        .fillna({"market_too": False})
        .select("symbol", "date", "n_rows", "lacking", "market_too")
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's distinct instrument count, mean close and median close.

    The count and median use sketches that are partially aggregated before the shuffle. The count
    has about 1% error and the median has 0.1% rank error.
    """
    return (
        cast_prices(read_table(spark, data_dir, "price_rows"))
        .groupBy("date")
        .agg(
            count("date").alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg("symbol", 14)).alias("n_symbols"),
            avg("close").alias("mean_close"),
            percentile_approx("close", 0.5, 1000).alias("median_close"),
        )
        .filter(col("n_rows") > 0)
    )


def _build_validated_daily_features(
    raw_df: DataFrame, keys: Sequence[str], outputs: Outputs, strict: bool
) -> DataFrame:
    """Write rows with malformed fields to ``quarantine`` and return the daily features."""
    daily_df, malformed_df = daily_features_and_malformed(raw_df, keys)
    quarantine_table = outputs.table("quarantine")
    quarantined_df = quarantine_table.replace(malformed_df)
    if strict and (example := quarantined_df.first()):
        raise ValueError(
            f"malformed fields, for example in {example}; see {quarantine_table.path}"
        )
    return daily_df
