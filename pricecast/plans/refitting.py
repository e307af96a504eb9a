"""Model initialization and fine-tuning of stored models on precomputed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricecast.operators.lstm.by_key import (
    gradient_step,
    gradients_by_key,
    loss_history,
)
from pricecast.operators.lstm.optimizers import ADAM_RATE, EPOCHS, PLAIN_RATE
from pricecast.operators.lstm.pooled import (
    EpochLoss,
    WindowPools,
    lstm_descend,
    mean_gradient,
)
from pricecast.operators.lstm.sequential import Updates, lstm_fit_in_order
from pricecast.operators.lstm.weights import (
    HIDDEN_UNITS,
    lstm_init,
    to_weights_table,
    pack_models,
    unpack_models,
)
from pricecast.operators.splits import SEED, is_test, is_train
from pricecast.operators.windows import filter_labelled_windows
from pricecast.plans.inputs import SERIES, shared_model
from pricecast.sources.catalog import read_table, table_fingerprint
from pricecast.sources.frames import create_small_df
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_positive_ints

TIME_ORDER = ("start_idx", "window_id")


def lstm_init_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hidden_units: int = HIDDEN_UNITS,
    seed: int = SEED,
    scheme: str = "positive",
) -> DataFrame:
    """Initialize seeded random weights for each series and write them to ``weights``."""
    windows = read_table(spark, data_dir, "model_windows")
    weights = lstm_init(windows, SERIES, hidden_units, seed, scheme)
    return Outputs(spark, out_dir).table("weights").replace(weights)


def lstm_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the shared model's mean training loss for each parameter."""
    model = shared_model(spark, data_dir)
    gradient, n_windows = mean_gradient(
        _load_labelled_windows(spark, data_dir).filter(is_train()), model
    )
    gradient_df = to_weights_table(spark, gradient).withColumnRenamed(
        "value", "gradient"
    )
    return gradient_df.withColumn("n", lit(n_windows).cast("long"))


def lstm_train_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    step: int = 1,
    learning_rate: float = PLAIN_RATE,
) -> DataFrame:
    """Update each per-series model with one gradient step on its training windows.

    ``weights`` is initialized from the stored models, and each ``step`` idempotently commits a new
    version. Invalid models are dropped and recorded in ``skipped``.
    """
    require_positive_ints(step=step)
    outputs = Outputs(spark, out_dir)
    weights_table = outputs.table("weights")
    weights = weights_table.read_or_build(
        lambda: read_table(spark, data_dir, "series_weights")
    )
    if weights_table.has_batch(step):
        return weights
    models = checkpoint(pack_models(weights, SERIES))
    skipped_series = (
        weights.select("series_id").distinct().join(models, "series_id", "anti")
    )
    outputs.table("skipped").append(skipped_series.withColumn("step", lit(step)), step)
    windows = _load_labelled_windows(spark, data_dir).filter(is_train())
    gradients = gradients_by_key(windows, models, SERIES, "window_id")
    updated_weights = gradient_step(
        unpack_models(models, SERIES), gradients, SERIES, learning_rate
    )
    return weights_table.replace(updated_weights, step)


def lstm_fit_resumable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 20,
    learning_rate: float = ADAM_RATE,
) -> DataFrame:
    """Fine-tune the shared model on all training windows in a short, resumable Adam run."""
    return fit_shared_model(spark, data_dir, out_dir, epochs, learning_rate)


def fit_shared_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = EPOCHS,
    learning_rate: float = ADAM_RATE,
) -> DataFrame:
    """Train the shared model with one full-batch Adam step per epoch.

    State is checkpointed after each epoch. Rerunning with the same ``out_dir`` resumes an
    interrupted run or extends a completed one to more epochs. Overwrites ``losses`` and ``weights``.
    """
    initial_model = shared_model(spark, data_dir)
    fingerprints = {
        name: table_fingerprint(spark, data_dir, name)
        for name in ("model_windows", "shared_weights")
    }
    outputs = Outputs(spark, out_dir).resume(
        learning_rate=learning_rate, **fingerprints
    )
    with WindowPools(
        _load_labelled_windows(spark, data_dir).filter(is_train()),
        "split",
        ["window_id"],
    ) as pools:
        journal = outputs.journal("state")
        model, history = lstm_descend(
            pools, initial_model, epochs, learning_rate, "adam", journal
        )
    outputs.table("losses").replace(
        _create_loss_history_df(spark, history).drop("valid_loss")
    )
    return outputs.table("weights").replace(to_weights_table(spark, model))


def lstm_validation_curve(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    learning_rate: float = PLAIN_RATE,
) -> DataFrame:
    """Return the shared model's training and validation loss for the first few epochs."""
    return validation_curve(spark, data_dir, epochs, learning_rate)


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    epochs: int = EPOCHS,
    learning_rate: float = PLAIN_RATE,
) -> DataFrame:
    """Track training and validation loss in full-batch gradient descent to guide early stopping."""
    initial_model = shared_model(spark, data_dir)
    windows = _load_labelled_windows(spark, data_dir).filter(is_train() | is_test())
    with WindowPools(windows, "split", ["window_id"]) as pools:
        _, history = lstm_descend(pools, initial_model, epochs, learning_rate, "plain")
    return _create_loss_history_df(spark, history)


def lstm_fit_per_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 2,
    learning_rate: float = PLAIN_RATE,
) -> DataFrame:
    """Fine-tune a copy of the shared model per series with a few epochs of online training."""
    return fit_series_models(spark, data_dir, out_dir, epochs, learning_rate)


def fit_series_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = EPOCHS,
    learning_rate: float = PLAIN_RATE,
    rule: str = "exact",
    batch_size: int = 1,
) -> DataFrame:
    """Train a copy of the shared model per series, processing windows in chronological order.

    Each update averages over ``batch_size`` consecutive windows. Overwrites ``weights`` with the
    final models and returns the losses per series and epoch.
    """
    windows = _load_labelled_windows(spark, data_dir)
    initial_model = shared_model(spark, data_dir)
    update_config = Updates(learning_rate, rule, batch_size)
    models = lstm_fit_in_order(
        windows, SERIES, TIME_ORDER, initial_model, epochs, update_config
    )
    Outputs(spark, out_dir).table("weights").replace(unpack_models(models, SERIES))
    history = loss_history(models, [*SERIES, "n"])
    return history.select(*SERIES, "epoch", "n", "train_loss", "valid_loss")


def lstm_original_rule_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one online training epoch per series with the legacy update rule and return the weights.

    The legacy rule does not use the true gradient. It is kept for compatibility with older models.
    """
    windows = _load_labelled_windows(spark, data_dir).filter(is_train())
    initial_model = shared_model(spark, data_dir)
    models = lstm_fit_in_order(
        windows, SERIES, TIME_ORDER, initial_model, 1, Updates(rule="legacy")
    )
    return unpack_models(models, SERIES)


def _load_labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_windows(read_table(spark, data_dir, "model_windows"))


def _create_loss_history_df(spark: SparkSession, history: list[EpochLoss]) -> DataFrame:
    return create_small_df(
        spark, history, "epoch int, train_loss double, valid_loss double"
    )
