"""Validation and filtering of precomputed windows for scoring and training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, size, when

from pricecast.functions.prices import finite_or_null, is_finite
from pricecast.operators.series import WINDOW_LENGTH


def window_rejection_reason(expected_length: int = WINDOW_LENGTH) -> Column:
    """Return the reason the window ``x`` is invalid, or null if it is valid."""
    return (
        when(col("x").isNull(), "no_values")
        .when(size("x") != expected_length, "wrong_length")
        .when(~forall("x", lambda value: is_finite(value)), "missing_value")
    )


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that are valid for scoring, with non-finite ``y`` set to null."""
    return windows.filter(window_rejection_reason().isNull()).withColumn(
        "y", finite_or_null("y")
    )


def filter_labelled_windows(windows: DataFrame) -> DataFrame:
    """Return the valid windows with a finite label ``y``, for training or evaluation."""
    return windows.filter(is_finite("y") & window_rejection_reason().isNull())
