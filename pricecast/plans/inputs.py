"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricecast.operators.bars import labelled_bars
from pricecast.operators.daily import (
    cast_prices,
    daily_features,
    project_ohlc,
    filter_valid_ticks,
)
from pricecast.operators.long_series import scaled_long_series
from pricecast.operators.lstm.weights import load_model
from pricecast.operators.series import WindowShape
from pricecast.operators.splits import random_split
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs, Table
from pricecast.sources.workspace import checkpoint

SYMBOL = ("symbol",)
SERIES = ("series_id",)


def load_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and compute market-wide daily features."""
    return daily_features(
        cast_prices(project_ohlc(read_table(spark, data_dir, "price_rows")))
    )


def load_symbol_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and compute daily features per instrument."""
    raw = project_ohlc(read_table(spark, data_dir, "price_rows"), SYMBOL)
    return daily_features(cast_prices(raw), SYMBOL)


def load_bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored bars and compute daily features per instrument."""
    return daily_features(read_table(spark, data_dir, "price_bars"), SYMBOL)


def load_complete_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``bar_id`` and the given columns for bars that are valid for classification."""
    return labelled_bars(read_table(spark, data_dir, "price_bars")).select(
        "bar_id", *columns
    )


def load_split_bars(
    spark: SparkSession, data_dir: str, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Load complete bars and assign a random train/test split, stratified by ``keys``."""
    bars = load_complete_bars(spark, data_dir, *keys, *columns)
    return checkpoint(random_split(bars, "bar_id", keys))


def load_tick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index ticks as a single scaled series with row indices and a train/test split."""
    ticks = filter_valid_ticks(read_table(spark, data_dir, "index_ticks"))
    return scaled_long_series(ticks, ["ts", "tick_id"], "price")


def shared_model(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> np.ndarray:
    """Load the shared model from a training job's ``weights`` table, or else ``shared_weights``.

    Raises an error if the model is incomplete.
    """
    if weights:
        return load_model(Table(spark, weights).read())
    return load_model(read_table(spark, data_dir, "shared_weights"))


def load_training_artifacts(
    spark: SparkSession, weights: str | None
) -> tuple[WindowShape, DataFrame | None]:
    """Load the window shape and scalers saved alongside a training job's ``weights`` table."""
    if not weights:
        return WindowShape(), None
    artifacts = Outputs(spark, weights.rstrip("/").rpartition("/")[0] or ".")
    settings = artifacts.journal("settings").read() or {}
    scalers = artifacts.table("scalers")
    return WindowShape(**settings.get("shape", {})), (
        scalers.read() if scalers.exists() else None
    )
