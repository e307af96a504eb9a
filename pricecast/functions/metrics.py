"""Aggregate expressions for forecast and classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    sqrt,
    try_divide,
)


def half_sse(error: Column) -> Column:
    """Compute the training loss: half the sum (not the mean) of squared errors."""
    return F.sum(error * error) / 2


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def last_value() -> Column:
    """Return the latest value in the window ``x``, used as the naive baseline forecast."""
    return element_at("x", -1)


def forecast_error() -> Column:
    return col("y") - col("y_pred")


def naive_error() -> Column:
    return col("y") - last_value()


def error_metrics(error: Column) -> list[Column]:
    """Return the ``n``, ``half_sse``, ``rmse`` and ``mae`` aggregates for an error column."""
    return [
        count(error).alias("n"),
        half_sse(error).alias("half_sse"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
    ]


def forecast_metrics() -> list[Column]:
    """Return ``n``, ``rmse``, ``mae`` and the baseline ``naive_rmse`` for scored windows."""
    return [
        count("*").alias("n"),
        rmse(forecast_error()).alias("rmse"),
        mae(forecast_error()).alias("mae"),
        rmse(naive_error()).alias("naive_rmse"),
    ]


def accuracy_metrics() -> list[Column]:
    """Return ``n``, ``correct`` and ``accuracy`` for ``prediction`` against ``label``."""
    n = count("*")
    correct = count_if(col("prediction") == col("label"))
    return [
        n.alias("n"),
        correct.alias("correct"),
        try_divide(correct, n).alias("accuracy"),
    ]
