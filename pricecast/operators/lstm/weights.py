"""Tabular representations of LSTM models.

A *weights* table has one row per parameter: ``tensor``, row ``i``, column ``j`` and ``value``. For
computation, each model is *packed* into one row whose ``parameters`` array is laid out as ``cell``
expects. A parameter's index in that array is its *slot*.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    instr,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pricecast.functions.prices import is_finite
from pricecast.operators.lstm.cell import hidden_units, parameter_count
from pricecast.operators.skew import salted_join, task_count
from pricecast.operators.splits import SEED
from pricecast.sources.catalog import SCHEMAS
from pricecast.sources.frames import create_small_df
from pricecast.validation import require_choice, require_positive_ints

HIDDEN_UNITS = 15
GATES = ("f", "i", "g", "o")
PARAMETER_KEY_COLUMNS = ("tensor", "i", "j")
WEIGHT_COLUMNS = (*PARAMETER_KEY_COLUMNS, "value")

# A shared model is sent to every task, so its size is capped: 512 units take about 8 MB.
MAX_SHARED_UNITS = 512


def parameter_names(hidden: int) -> list[tuple[str, int, int]]:
    """Return the ``(tensor, i, j)`` key of every parameter, in slot order."""
    rows = [(gate, i, hidden + 1) for gate in GATES for i in range(hidden)] + [
        ("y", 0, hidden)
    ]
    names = []
    for component, i, width in rows:
        names += [(f"w_{component}", i, j) for j in range(width)] + [
            (f"b_{component}", i, 0)
        ]
    return names


def load_model(weights: DataFrame) -> np.ndarray:
    """Collect a single-model weights table as a parameter array. Raise if it is incomplete."""
    limit = parameter_count(MAX_SHARED_UNITS)
    rows = weights.select(*WEIGHT_COLUMNS).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"a shared model may have at most {MAX_SHARED_UNITS} units")
    hidden = sum(row.tensor == "w_y" for row in rows)
    value_by_key = {(row.tensor, row.i, row.j): row.value for row in rows}
    parameters = np.array(
        [value_by_key.get(key) for key in parameter_names(hidden)], dtype=float
    )
    invalid_count = np.count_nonzero(~np.isfinite(parameters))
    if hidden < 1 or invalid_count or len(rows) != len(parameters):
        raise ValueError(
            f"incomplete model: {len(rows)} rows for {hidden} units, "
            f"and {invalid_count} of its {len(parameters)} parameters are absent or not finite"
        )
    return parameters


def to_weights_table(spark: SparkSession, parameters: np.ndarray) -> DataFrame:
    """Convert one model, or a gradient of the same shape, to a weights table."""
    names = parameter_names(hidden_units(parameters))
    rows = [(*name, value) for name, value in zip(names, parameters)]
    return create_small_df(spark, rows, SCHEMAS["shared_weights"]).coalesce(1)


def check_models(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate each model, returning ``hidden_units``, a ``complete`` flag and the error counts
    ``n_absent``, ``n_stray`` (unexpected or duplicate parameters) and ``n_not_finite``.
    """
    hidden = col("hidden_units")
    slot = col("_slot")
    slot_count = count_distinct(slot)
    errors = col("n_absent") + col("n_stray") + col("n_not_finite")
    return (
        _with_slots(weights, _shapes(weights, keys), keys)
        .groupBy(*keys, hidden)
        .agg(
            (parameter_count(hidden) - slot_count).alias("n_absent"),
            (count("*") - slot_count).alias("n_stray"),
            count_if(slot.isNotNull() & ~is_finite("value")).alias("n_not_finite"),
        )
        .withColumns(
            {
                "hidden_units": hidden.cast("int"),
                "complete": (hidden > 0) & (errors == 0),
            }
        )
    )


def pack_models(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each complete model into one row with a ``parameters`` array; drop invalid models."""
    hidden = col("hidden_units")
    # Only groups with the expected row count reach collect_list, however large the others are.
    valid_shapes = _shapes(weights, keys).filter(
        (hidden > 0) & (parameter_count(hidden) == col("n"))
    )
    return (
        _with_slots(weights, valid_shapes, keys)
        .filter(col("_slot").isNotNull() & is_finite("value"))
        .groupBy(*keys, "n")
        .agg(sort_array(collect_list(struct("_slot", "value"))).alias("_entries"))
        .filter(size(array_distinct("_entries._slot")) == col("n"))
        .select(*keys, col("_entries.value").alias("parameters"))
    )


def unpack_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode packed models into a weights table; the inverse of ``pack_models``."""
    hidden = ((sqrt(65 + 16 * size("parameters")) - 9) / 8).cast("int")
    exploded = models.withColumn("_hidden", hidden).select(
        *keys, "_hidden", posexplode("parameters").alias("_slot", "value")
    )
    return exploded.select(*keys, *_slot_to_parameter_key(col("_hidden")), "value")


def lstm_init(
    series: DataFrame,
    keys: Sequence[str],
    hidden: int = HIDDEN_UNITS,
    seed: int = SEED,
    scheme: str = "positive",
) -> DataFrame:
    """Return a weights table with a randomly initialized model for each distinct key.

    With ``s = 1 / sqrt(hidden + 1)``, "positive" draws gate weights from ``[0, s)`` and all others
    from ``[0, 1)``, while "centered" draws everything from ``[-s, s)``. Each value comes from a
    hash of the seed, key and slot, so initialization is deterministic and independent per series.
    """
    require_positive_ints(hidden=hidden)
    require_choice("scheme", scheme, ("positive", "centered"))
    uniform = shiftrightunsigned(xxhash64(lit(seed), *keys, "_slot"), 11) / float(2**53)
    bound = 1 / math.sqrt(hidden + 1)
    if scheme == "centered":
        value = (2 * uniform - 1) * bound
    else:
        is_gate_weight = col("tensor").isin([f"w_{gate}" for gate in GATES])
        value = uniform * when(is_gate_weight, bound).otherwise(1.0)
    slots = sequence(lit(0), lit(parameter_count(hidden) - 1))
    return (
        series.select(*keys)
        .distinct()
        .repartition(task_count(series.sparkSession))
        .withColumn("_slot", explode(slots))
        .select(*keys, "_slot", *_slot_to_parameter_key(lit(hidden)))
        .select(*keys, *PARAMETER_KEY_COLUMNS, value.alias("value"))
    )


def _shapes(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    units = count_if(col("tensor") == "w_y")
    return weights.groupBy(*keys).agg(
        units.alias("hidden_units"), count("*").alias("n")
    )


def _with_slots(
    weights: DataFrame, shapes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``_slot`` in its model, or null if its parameter key is invalid."""
    tensor, i, j, hidden = (
        col(name) for name in (*PARAMETER_KEY_COLUMNS, "hidden_units")
    )
    components = (*GATES, "y")
    component_index = instr(lit("".join(components)), tensor.substr(3, 1)) - 1
    is_head = component_index == len(GATES)
    is_bias = tensor.startswith("b")
    height = when(is_head, 1).otherwise(hidden)
    width = when(is_head, hidden).otherwise(hidden + 1)
    is_valid = (
        tensor.isin([f"{kind}_{name}" for kind in "wb" for name in components])
        & i.between(0, height - 1)
        & j.between(0, when(is_bias, 0).otherwise(width - 1))
    )
    slot = (component_index * hidden + i) * (hidden + 2) + when(
        is_bias, width
    ).otherwise(j)
    keyed_df = weights.withColumn("_name", struct(*PARAMETER_KEY_COLUMNS))
    return salted_join(keyed_df, shapes, keys, "_name").withColumn(
        "_slot", when(is_valid, slot)
    )


def _slot_to_parameter_key(hidden: Column) -> list[Column]:
    """Derive ``tensor``, ``i`` and ``j`` columns from ``_slot``, matching ``parameter_names``."""
    row = (col("_slot") / (hidden + 2)).cast("int")
    column = col("_slot") % (hidden + 2)
    component_index = (row / hidden).cast("int")
    is_bias = column == when(component_index == len(GATES), hidden).otherwise(
        hidden + 1
    )
    weight, bias = (lit([f"{kind}_{name}" for name in (*GATES, "y")]) for kind in "wb")
    return [
        get(when(is_bias, bias).otherwise(weight), component_index).alias("tensor"),
        (row % hidden).alias("i"),
        when(is_bias, 0).otherwise(column).alias("j"),
    ]
