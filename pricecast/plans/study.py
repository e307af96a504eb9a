"""End-to-end market study pipeline, from a price CSV to evaluation metrics for both models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from pricecast.operators.daily import (
    cast_prices,
    daily_features,
    order_by_date,
    project_ohlc,
)
from pricecast.operators.lstm.optimizers import ADAM_RATE, EPOCHS, TrainingConfig
from pricecast.operators.lstm.weights import HIDDEN_UNITS
from pricecast.operators.neighbors.cells import K
from pricecast.operators.series import WINDOW_LENGTH, WindowShape
from pricecast.plans.direction import VOTE_COLUMNS, classify_days, split_days
from pricecast.plans.training import forecast_market, market_errors
from pricecast.sources.files import fingerprint
from pricecast.sources.frames import create_small_df
from pricecast.sources.price_csv import scan_price_csv
from pricecast.sources.tables import Outputs
from pricecast.validation import require_positive_ints


def run_study(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    k: int = K,
    hidden_units: int = HIDDEN_UNITS,
    epochs: int = EPOCHS,
    learning_rate: float = ADAM_RATE,
    strict: bool = False,
    multi_line: bool = False,
    patience: int | None = None,
    validate: bool = False,
    length: int = WINDOW_LENGTH,
    horizon: int = 1,
    skip_first: bool = True,
) -> DataFrame:
    """Build the daily market table from a CSV, run both models and return evaluation metrics.

    Writes ``daily``, the classifier's ``directions``, the forecaster's ``weights``, ``losses`` and
    ``forecasts``, and the returned ``figures``. Each table is built from persisted upstream tables,
    so a restarted run resumes at the first missing one; resuming fails if the CSV has changed. The
    classifier uses a random split and the forecaster a chronological one. With ``strict``, a
    malformed date or price fails the run.
    """
    require_positive_ints(k=k)
    config = TrainingConfig(hidden_units, epochs, learning_rate, patience, validate)
    shape = WindowShape(length, horizon, skip_first)
    raw = project_ohlc(scan_price_csv(spark, csv_path, multi_line))
    options = {"k": k, "strict": strict, "shape": asdict(shape), **asdict(config)}
    outputs = Outputs(spark, out_dir).resume(
        csv=fingerprint(spark, csv_path), **options
    )

    bars = cast_prices(raw, on_error="raise" if strict else "null")
    daily = outputs.table("daily").read_or_build(
        lambda: order_by_date(daily_features(bars))
    )
    directions = outputs.table("directions").read_or_build(
        lambda: _predict_directions(daily, k)
    )
    forecasts = forecast_market(daily, config, shape, outputs)
    return outputs.table("figures").read_or_build(
        lambda: _compute_metrics(directions, forecasts)
    )


def _predict_directions(daily: DataFrame, k: int) -> DataFrame:
    """Return each day's split, label and k-NN vote; the vote is null without training data."""
    days = split_days(daily)
    return days.join(
        classify_days(days, k=k).select("date", *VOTE_COLUMNS), "date", "left"
    )


def _compute_metrics(directions: DataFrame, forecasts: DataFrame) -> DataFrame:
    is_correct = (col("prediction") == col("label")).cast("int")
    classifier_metrics = directions.groupBy("split").agg(
        count("*").alias("days"), avg(is_correct).alias("accuracy")
    )
    return (
        create_small_df(
            directions.sparkSession, [("train",), ("test",)], "split string"
        )
        .join(classifier_metrics, "split", "left")
        .join(market_errors(forecasts), "split", "left")
        .fillna(0, ["days", "windows"])
    )
