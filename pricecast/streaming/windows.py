"""Streaming scoring and online training on model windows, deduplicated by ``window_id``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide, when

from pricecast.functions.metrics import forecast_error, half_sse
from pricecast.functions.prices import finite_or_null
from pricecast.operators.lstm.optimizers import PLAIN_RATE
from pricecast.operators.lstm.scoring import forecast_with_selected_model
from pricecast.operators.lstm.sequential import final_models, sequential_pass
from pricecast.operators.skew import broadcast_if_small
from pricecast.operators.windows import filter_valid_windows, window_rejection_reason
from pricecast.plans.inputs import SERIES
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.streaming.runner import RunningJob, add_to_totals, write_batches
from pricecast.validation import require_valid_learning_rate


def live_forecast_errors(
    windows: DataFrame,
    model: np.ndarray,
    out_dir: str | None = None,
    every: str | None = None,
) -> RunningJob:
    """Append each valid window's forecast to ``forecasts`` and maintain running error metrics."""
    outputs = Outputs(windows.sparkSession, out_dir)
    scored_df = windows.dropDuplicates(["window_id"]).select(
        "window_id",
        "series_id",
        "split",
        finite_or_null("y").alias("y"),
        forecast_with_selected_model(
            [model], when(window_rejection_reason().isNull(), 0)
        ).alias("y_pred"),
    )

    def aggregate_errors(df: DataFrame) -> DataFrame:
        error = forecast_error()
        return df.groupBy("series_id", "split").agg(
            count(error).alias("n"),
            count_if(error.isNull()).alias("n_skipped"),
            half_sse(error).alias("half_sse"),
            F.sum(F.abs(error)).alias("absolute_sum"),
        )

    forecasts = outputs.table("forecasts").create(scored_df.schema)
    totals = outputs.table("totals", ["series_id", "split"]).create(
        aggregate_errors(scored_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts.append(batch_df.filter(col("y_pred").isNotNull()), batch_id)
        add_to_totals(totals, aggregate_errors(batch_df), batch_id)

    def read_result() -> DataFrame:
        metrics = {
            "rmse": sqrt(try_divide(2 * col("half_sse"), "n")),
            "mae": try_divide("absolute_sum", "n"),
        }
        return totals.read().withColumns(metrics).drop("absolute_sum")

    return RunningJob(
        [write_batches(scored_df, totals, process_batch, every)], read_result
    )


def live_online_training(
    windows: DataFrame,
    model: np.ndarray,
    out_dir: str | None = None,
    every: str | None = None,
    learning_rate: float = PLAIN_RATE,
) -> RunningJob:
    """Score each incoming window with its series' model, then train the model on its label.

    This keeps ``forecasts`` strictly out-of-sample. Each series starts from a copy of ``model``,
    and windows must arrive in increasing ``window_id`` order. Models are stored in the ``models``
    table rather than in streaming state, so Spark can sort each batch and other jobs can read them.
    """
    require_valid_learning_rate(learning_rate)
    outputs = Outputs(windows.sparkSession, out_dir)
    has_label = col("y").isNotNull().alias("learn")
    valid_df = filter_valid_windows(windows).select(
        "window_id", "series_id", "x", "y", has_label
    )
    models = outputs.table("models", SERIES)
    forecasts = outputs.table("forecasts").create(
        "window_id long, series_id long, updates_before long, y_pred double"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if models.has_batch(batch_id):
            return
        series_ids = broadcast_if_small(batch_df.select("series_id").distinct())
        stored_models = (
            models.read().join(series_ids, "series_id", "semi")
            if models.exists()
            else None
        )
        scored_df = checkpoint(
            sequential_pass(
                batch_df, SERIES, ["window_id"], model, stored_models, learning_rate
            )
        )
        forecasts.append(
            scored_df.select("window_id", *SERIES, "updates_before", "y_pred"), batch_id
        )
        # Commit the models last, so that a replayed batch still reads the pre-batch models.
        models.upsert(final_models(scored_df, SERIES), batch_id)

    deduplicated_df = valid_df.dropDuplicates(["window_id"])
    return RunningJob(
        [write_batches(deduplicated_df, forecasts, process_batch, every)],
        forecasts.read,
    )
