"""Arithmetic on prices: spreads, direction, distance and min-max scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt, when

PRICES = ("open", "high", "low", "close")

# Compare differences at this precision so that floating-point summation order in a mean cannot
# flip a label or reorder neighbours.
DECIMALS = 9
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_present(*names: str) -> Column:
    """True if no column is null. Unlike ``dropna``, this is pushed down to a Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in names), lit(True))


def is_finite(*values: Column | str) -> Column:
    """True if no value is null, NaN or infinite. Spark orders NaN above infinity."""
    return reduce(
        and_, (as_column(v).isNotNull() & (F.abs(v) < math.inf) for v in values)
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so they do not propagate through aggregates."""
    return when(F.abs(value) < math.inf, as_column(value))


def difference(left: Column | str, right: Column | str) -> Column:
    return F.round(as_column(left) - as_column(right), DECIMALS)


def close_open_spread() -> Column:
    """Return the signed intraday price change (close minus open)."""
    return difference("close", "open")


def high_low_spread() -> Column:
    """Return the daily price range (high minus low)."""
    return difference("high", "low")


def direction_label(price_change: Column | str) -> Column:
    """Return 1 for up and 0 for down; a flat day counts as up."""
    return (as_column(price_change) >= 0).cast("int")


def feature_distance(
    left: Sequence[Column], right: Sequence[Column], rounded: bool = True
) -> Column:
    """Compute the Euclidean distance, by default rounded half up to ``DECIMALS`` places."""
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    distance = (
        F.abs(diffs[0])
        if len(diffs) == 1
        else sqrt(reduce(add, (d * d for d in diffs)))
    )
    if not rounded:
        return distance
    # Avoid round(): it uses BigDecimal, which would dominate the cost of a neighbour search.
    scale = 10.0**DECIMALS
    return when(distance < 1e9, floor(distance * scale + 0.5) / scale).otherwise(
        distance
    )


def has_nonzero_range() -> Column:
    """True if ``lo``..``hi`` spans at least ``TOLERANCE``, i.e. the series is not constant."""
    return col("hi") - col("lo") >= TOLERANCE


def scaled(price: Column | str) -> Column:
    """Min-max scale from ``lo``..``hi`` to 0..1 without clipping; null for a constant series."""
    return when(
        has_nonzero_range(), (as_column(price) - col("lo")) / (col("hi") - col("lo"))
    )


def inverse_scale(value: Column | str) -> Column:
    """Convert a scaled value back to a price; the inverse of ``scaled``."""
    return col("lo") + as_column(value) * (col("hi") - col("lo"))


def below_range(price: Column | str) -> Column:
    return col("lo") - as_column(price) > TOLERANCE


def above_range(price: Column | str) -> Column:
    return as_column(price) - col("hi") > TOLERANCE
