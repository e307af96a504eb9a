"""LSTM inference. No state is shared between windows, so they can be scored in any order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pricecast.operators.lstm import cell
from pricecast.operators.matrices import to_lists, to_matrix
from pricecast.operators.runs import behind_leaders, runs
from pricecast.operators.skew import SALT, salt_hot_keys, task_count
from pricecast.validation import require_positive_ints

STATES = ("forget_gate", "input_gate", "candidate", "output_gate", "cell", "hidden")


def forecast(model: np.ndarray, skip_first: bool = True) -> Column:
    """Return the model's forecast for the window ``x``."""
    return _map_window_batches(
        lambda batch: cell.predict(model, batch, skip_first), "double"
    )


def forecast_with_selected_model(
    models: Sequence[np.ndarray], model_index: Column
) -> Column:
    """Forecast with the model at ``model_index``. A null index gives null without reading ``x``."""

    @arrow_udf("double")
    def lstm(windows: pa.Array, indices: pa.Array) -> pa.Array:
        indices = indices.fill_null(-1).to_numpy()
        forecasts = np.zeros(len(windows))
        for index in np.unique(indices[indices >= 0]):
            row_mask = indices == index
            forecasts[row_mask] = cell.predict(
                models[index], to_matrix(windows.filter(row_mask))
            )
        return pa.array(forecasts, mask=indices < 0)

    return lstm("x", model_index.cast("int"))


def encode_window(model: np.ndarray) -> Column:
    """Return the hidden state after the last step of the window ``x``."""
    return _map_window_batches(
        lambda batch: cell.forward(model, batch).hidden[-1].T, "array<double>"
    )


def recursive_forecast(model: np.ndarray, steps: int) -> Column:
    """Forecast ``steps`` values after ``x``, feeding each prediction back into the window."""
    require_positive_ints(steps=steps)

    def forecast_batch(batch: np.ndarray) -> np.ndarray:
        for step in range(steps):
            batch = np.column_stack([batch, cell.predict(model, batch[:, step:])])
        return batch[:, -steps:]

    return _map_window_batches(forecast_batch, "array<double>")


def lstm_score(
    windows: DataFrame, model: np.ndarray, skip_first: bool = True
) -> DataFrame:
    """Add ``y_pred`` by scoring all windows with one model. Supports streaming DataFrames."""
    return windows.withColumn("y_pred", forecast(model, skip_first=skip_first))


def lstm_score_by_key(
    windows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    id_col: str | None = None,
    fallback: np.ndarray | None = None,
) -> DataFrame:
    """Score each window with its key's packed model, or with ``fallback`` if the key has none.

    Adds ``y_pred``, the ``hidden_units`` of the model used and ``own_model``, which is false for
    the fallback. Windows with neither model are dropped. Hot keys are salted by ``id_col``, which
    may be omitted only for windows of daily series.
    """
    columns = windows.columns
    models = models.select(*keys, "parameters")
    schema = (
        windows.schema.toNullable()
        .add("y_pred", "double")
        .add("hidden_units", "integer")
    )
    schema.add("own_model", "boolean")
    if id_col is not None:
        windows, models = salt_hot_keys(windows, models, keys, id_col)
        keys = [*keys, SALT]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, model_row, has_own_model in runs(batches, keys):
            model = (
                model_row["parameters"].values.to_numpy() if has_own_model else fallback
            )
            if model is not None:
                score_columns = [
                    cell.predict(model, to_matrix(rows["x"])),
                    np.full(len(rows), cell.hidden_units(model), np.int32),
                    np.full(len(rows), has_own_model),
                ]
                yield pa.record_batch(
                    [*rows.select(columns).columns, *score_columns], schema.names
                )

    return behind_leaders(windows, models, keys).mapInArrow(score_partition, schema)


def unfold_states(
    windows: DataFrame, model: np.ndarray, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per window, ``step`` and ``unit``, with a column for each of ``STATES``."""
    ids = list(id_cols)
    schema = (
        windows.select(*ids)
        .schema.toNullable()
        .add("step", "integer")
        .add("unit", "integer")
    )
    for name in STATES:
        schema.add(name, "double")

    def explode_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in cell.batch_slices(len(batch))
        ):
            trace = cell.forward(model, to_matrix(rows["x"]))
            states = [*cell.by_gate(trace.gates), trace.cells[1:], trace.hidden[1:]]
            step, unit, window = np.indices(states[0].shape, np.int32).reshape(3, -1)
            columns = [*rows.select(ids).take(window).columns, step + 1, unit]
            yield pa.record_batch(
                columns + [state.ravel() for state in states], schema.names
            )

    # The output is two orders of magnitude larger than the input, so repartition first.
    repartitioned = windows.select(*ids, "x").repartition(
        task_count(windows.sparkSession), *ids
    )
    return repartitioned.mapInArrow(explode_states, schema)


def _map_window_batches(
    batch_fn: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of windows through an Arrow UDF on the column ``x``."""

    @arrow_udf(return_type)
    def lstm(windows: pa.Array) -> pa.Array:
        matrix = to_matrix(windows)
        values = np.concatenate(
            [batch_fn(matrix[rows]) for rows in cell.batch_slices(len(matrix))]
        )
        return pa.array(values) if values.ndim == 1 else to_lists(values)

    return lstm("x")
