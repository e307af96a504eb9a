"""Train/test splits, scalers and supervised windows for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    timestamp_diff,
    when,
)

from pricecast.functions.metrics import error_metrics, naive_error
from pricecast.functions.prices import above_range, below_range
from pricecast.operators.daily import filter_valid_ticks
from pricecast.operators.long_series import long_sliding_windows
from pricecast.operators.series import (
    index_series,
    minmax_scale,
    scaled_series,
    select_series,
    series_range,
    sliding_windows,
)
from pricecast.operators.skew import limit_sketch_partitions
from pricecast.operators.splits import (
    SEED,
    TEST_FRACTION,
    chrono_split,
    is_test,
    is_train,
    random_split,
)
from pricecast.plans.inputs import (
    SYMBOL,
    load_bar_days,
    load_symbol_days,
    load_tick_series,
)
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs

WINDOW_COLUMNS = ("symbol", "start_idx", "split", "target_date", "x", "y")


def random_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of the stored bars using a reproducible random split."""
    bars = read_table(spark, data_dir, "price_bars").select("bar_id", "symbol", "date")
    return random_split(bars, "bar_id", test_share=test_share, seed=seed)


def symbol_close_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on each instrument's daily closes and write it to ``scalers``."""
    scalers = series_range(load_bar_days(spark, data_dir), SYMBOL)
    return Outputs(spark, out_dir).table("scalers").replace(scalers)


def symbol_scaled_series(
    spark: SparkSession,
    data_dir: str,
    price: str = "close",
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Index each instrument's daily rows, scale ``price`` to [0, 1] and split chronologically."""
    daily = select_series(load_bar_days(spark, data_dir), SYMBOL, price)
    series = scaled_series(daily, SYMBOL, price, test_share)
    return series.select("symbol", "date", "idx", price, "value", "split")


def symbol_scaled_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each instrument's test rows by its training range to avoid data leakage.

    ``outside`` flags out-of-range closes, where the model has to extrapolate.
    """
    daily = chrono_split(index_series(load_bar_days(spark, data_dir), SYMBOL))
    out_of_range = coalesce(below_range("close") | above_range("close"), lit(False))
    return (
        minmax_scale(daily, SYMBOL, fit_on=is_train())
        .filter(is_test())
        .select(
            "symbol",
            "date",
            "close",
            "lo",
            "hi",
            "value",
            out_of_range.alias("outside"),
        )
    )


def symbol_training_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ten-day sliding windows for each instrument from the raw export.

    Overwrites the ``windows`` table, partitioned by split to allow partition pruning.
    """
    windows = sliding_windows(
        scaled_series(load_symbol_days(spark, data_dir), SYMBOL), SYMBOL
    )
    table = Outputs(spark, out_dir).table("windows")
    return table.replace(windows.select(*WINDOW_COLUMNS), partition_by=["split"])


def symbol_horizon_windows(
    spark: SparkSession, data_dir: str, length: int = 20, horizon: int = 5
) -> DataFrame:
    """Build sliding windows with a target ``horizon`` days ahead, including unlabelled windows."""
    series = scaled_series(load_bar_days(spark, data_dir), SYMBOL)
    windows = sliding_windows(series, SYMBOL, length, horizon, keep_unlabeled=True)
    return windows.select(*WINDOW_COLUMNS)


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive (previous close) baseline per instrument and split."""
    windows = sliding_windows(
        scaled_series(load_symbol_days(spark, data_dir), SYMBOL), SYMBOL
    )
    return windows.groupBy("symbol", "split").agg(*error_metrics(naive_error()))


def long_series_scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, scale and split the tick series without a single-partition sort."""
    return load_tick_series(spark, data_dir).select("tick_id", "idx", "value", "split")


def long_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all ten-tick sliding windows over the index series."""
    windows = long_sliding_windows(
        load_tick_series(spark, data_dir), from_target=["tick_id"]
    )
    return windows.select("start_idx", "split", "target_tick_id", "x", "y")


def approx_chrono_cutoff(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Find a cutoff timestamp with about ``test_share`` of the ticks after it, for use in filters.

    A quantile sketch estimates the cutoff without a sort; a second scan counts each split exactly.
    """
    ticks = filter_valid_ticks(read_table(spark, data_dir, "index_ticks"))
    # The sketch works on doubles, so timestamps are compared with its estimate as doubles too.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    epoch_micros = timestamp_diff("microsecond", epoch, "ts").cast("double")
    tick_times = limit_sketch_partitions(ticks.select(epoch_micros.alias("time")))
    approx_cutoff = tick_times.agg(
        percentile_approx("time", 1 - test_share, 10_000)
    ).scalar()
    return (
        ticks.select(when(epoch_micros <= approx_cutoff, col("ts")).alias("train_ts"))
        .agg(
            count("*").alias("n"),
            F.max("train_ts").alias("cutoff"),
            count("train_ts").alias("n_train"),
        )
        .withColumn("n_test", col("n") - col("n_train"))
        .filter(col("n") > 0)
    )
