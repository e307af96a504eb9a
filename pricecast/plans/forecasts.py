"""Closing price forecasts using a single model for all instruments.

Jobs use the stored shared model unless ``weights`` points to a table written by a training job.
In that case, inputs use the window shape and scaler ranges saved during training. Only instruments
not seen in training are scaled by their own range.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, to_date, trunc

from pricecast.functions.metrics import error_metrics, forecast_error
from pricecast.functions.prices import scaled, inverse_scale
from pricecast.operators.long_series import long_sliding_windows
from pricecast.operators.lstm.scoring import recursive_forecast, lstm_score
from pricecast.operators.series import WindowShape, scaled_series, with_stored_range
from pricecast.plans.inputs import (
    SYMBOL,
    load_bar_days,
    shared_model,
    load_symbol_days,
    load_tick_series,
    load_training_artifacts,
)
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint


def forecast_next_closes(latest_windows: DataFrame, model: np.ndarray) -> DataFrame:
    """Score the valid rows of ``latest_windows``, adding ``y_pred`` and ``forecast_close``."""
    scored = lstm_score(latest_windows.filter(col("left_out").isNull()), model)
    return scored.withColumn("forecast_close", inverse_scale("y_pred"))


def next_day_close_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Forecast each instrument's next close, in price units, from the raw export.

    Upserts into ``forecasts`` by symbol and last date, preserving the forecast history.
    ``left_out`` lists the instruments excluded because their series is constant or too short.
    """
    model = shared_model(spark, data_dir, weights)
    outputs = Outputs(spark, out_dir)
    shape, scalers = load_training_artifacts(spark, weights)
    latest_windows = checkpoint(
        shape.latest(load_symbol_days(spark, data_dir), SYMBOL, scalers)
    )
    exclusion_reasons = latest_windows.select(
        "symbol", "days", col("left_out").alias("reason")
    )
    outputs.table("left_out").replace(exclusion_reasons.dropna(subset=["reason"]))
    forecasts = forecast_next_closes(latest_windows, model).select(
        "symbol", "last_date", "last_close", "y_pred", "forecast_close"
    )
    outputs.table("forecasts", ["symbol", "last_date"]).upsert(forecasts)
    return forecasts


def multi_day_close_forecast(
    spark: SparkSession, data_dir: str, days: int = 5, weights: str | None = None
) -> DataFrame:
    """Forecast the next ``days`` closes recursively, feeding each prediction back as input."""
    predictions = recursive_forecast(shared_model(spark, data_dir, weights), days)
    shape, scalers = load_training_artifacts(spark, weights)
    return (
        shape.latest(load_bar_days(spark, data_dir), SYMBOL, scalers)
        .filter(col("left_out").isNull())
        .select("*", posexplode(predictions).alias("step", "y_pred"))
        .select(
            "symbol",
            (col("step") + 1).alias("days_ahead"),
            "last_date",
            "y_pred",
            inverse_scale("y_pred").alias("forecast_close"),
        )
    )


def symbol_forecast_vs_observed(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Backtest the model, returning forecast and actual closes by instrument and date."""
    series = scaled_series(load_bar_days(spark, data_dir), SYMBOL)
    shape, scalers = load_training_artifacts(spark, weights)
    if scalers is not None:
        series = with_stored_range(series, scalers, SYMBOL).withColumn(
            "value", scaled("close")
        )
    windows = shape.cut(series, SYMBOL, from_target=["date", "close"])
    return lstm_score(windows, shared_model(spark, data_dir, weights)).select(
        "symbol",
        "target_date",
        "split",
        "y",
        "y_pred",
        col("target_close").alias("close"),
        inverse_scale("y_pred").alias("forecast_close"),
    )


def long_series_forecast_errors(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compute monthly error metrics on the index ticks to identify periods of poor performance."""
    if load_training_artifacts(spark, weights)[0] != WindowShape():
        raise ValueError(
            "ticks are scored only by models with the default window shape"
        )
    windows = long_sliding_windows(
        load_tick_series(spark, data_dir), from_target=["ts"]
    )
    return (
        lstm_score(windows, shared_model(spark, data_dir, weights))
        .groupBy("split", trunc(to_date("target_ts"), "month").alias("month"))
        .agg(*error_metrics(forecast_error()))
    )
