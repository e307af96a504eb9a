"""Indexing, scaling and sliding windows for daily series.

A daily series has at most one row per calendar day, regardless of the number of source bars, so
plain window functions are safe here and share one shuffle. ``long_series`` covers unbounded series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from pricecast.functions.prices import difference, scaled, has_nonzero_range
from pricecast.operators.ordering import unbounded_window, with_position
from pricecast.operators.splits import TEST_FRACTION, chrono_split
from pricecast.validation import require_positive_ints

WINDOW_LENGTH = 10


@dataclass(frozen=True)
class WindowShape:
    """Shape of a model's window: ``length`` values, and a target ``horizon`` days after the last.

    Models ignore the first element of a window. When ``skip_first`` is false, the window is
    left-padded with a zero so that all values are used.
    """

    length: int = WINDOW_LENGTH
    horizon: int = 1
    skip_first: bool = True

    def __post_init__(self):
        require_positive_ints(length=self.length, horizon=self.horizon)
        if self.skip_first and self.length == 1:
            raise ValueError(
                "a length of 1 leaves nothing to read unless skip_first is off"
            )

    def cut(
        self,
        series_df: DataFrame,
        keys: Sequence[str],
        from_target: Sequence[str] = ("date",),
    ) -> DataFrame:
        windows_df = sliding_windows(
            series_df, keys, self.length, self.horizon, from_target=from_target
        )
        return self._filled(windows_df)

    def latest(
        self, daily: DataFrame, keys: Sequence[str], scalers_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest window of each series for a next-day forecast."""
        if self.horizon != 1:
            raise ValueError(
                f"the model forecasts {self.horizon} days ahead, not the next day"
            )
        return self._filled(latest_windows(daily, keys, self.length, scalers_df))

    def _filled(self, windows_df: DataFrame) -> DataFrame:
        return (
            windows_df
            if self.skip_first
            else windows_df.withColumn("x", array_prepend("x", 0.0))
        )


def select_series(
    daily: DataFrame, keys: Sequence[str] = (), price_col: str = "close"
) -> DataFrame:
    """Select the keys, the date and the price column to forecast."""
    return daily.select(*keys, "date", price_col)


def index_series(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``idx``, the 0-based day index ignoring calendar gaps, and ``n``, the series length."""
    return with_position(daily, keys, ["date"], bounded=True)


def series_range(
    daily: DataFrame, keys: Sequence[str] = (), price_col: str = "close"
) -> DataFrame:
    """Fit a min-max scaler per series, returning ``days``, ``lo``, ``hi`` and ``span``."""
    return (
        daily.groupBy(*keys)
        .agg(
            count("*").alias("days"),
            F.min(price_col).alias("lo"),
            F.max(price_col).alias("hi"),
        )
        .withColumn(
            "span", when(has_nonzero_range(), difference("hi", "lo")).otherwise(0.0)
        )
    )


def minmax_scale(
    daily: DataFrame,
    keys: Sequence[str] = (),
    price_col: str = "close",
    fit_on: Column | None = None,
) -> DataFrame:
    """Add the range ``lo`` and ``hi`` and the scaled ``value``, which is null for a constant series.

    By default the range is fitted on the whole series, which leaks the test period into it. Pass
    ``fit_on`` to select the rows used for fitting.
    """
    fit_values = col(price_col) if fit_on is None else when(fit_on, col(price_col))
    series_window = unbounded_window(Window.partitionBy(*keys).orderBy("date"))
    range_cols = {
        "lo": F.min(fit_values).over(series_window),
        "hi": F.max(fit_values).over(series_window),
    }
    return daily.withColumns(range_cols).withColumn("value", scaled(price_col))


def with_stored_range(
    df: DataFrame, scalers_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace ``lo`` and ``hi`` with those in ``scalers_df``. Unmatched series keep their own."""
    stored_ranges_df = scalers_df.select(*keys, struct("lo", "hi").alias("_range"))
    range_cols = {bound: coalesce(f"_range.{bound}", bound) for bound in ("lo", "hi")}
    return (
        df.join(stored_ranges_df, list(keys), "left")
        .withColumns(range_cols)
        .drop("_range")
    )


def scaled_series(
    daily: DataFrame,
    keys: Sequence[str] = (),
    price_col: str = "close",
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Index, scale and chronologically split each series, ready for ``sliding_windows``."""
    return chrono_split(
        minmax_scale(index_series(daily, keys), keys, price_col), test_fraction
    )


def sliding_windows(
    series_df: DataFrame,
    keys: Sequence[str] = (),
    length: int = WINDOW_LENGTH,
    horizon: int = 1,
    keep_unlabeled: bool = False,
    from_target: Sequence[str] = ("date",),
    order: str = "date",
) -> DataFrame:
    """Build supervised windows from ``value``, one per starting row, never crossing a ``split``.

    Adds ``start_idx``; ``x``, the ``length`` values starting there; ``y``, the value ``horizon``
    rows after the last of them; and ``target_<name>`` for each column in ``from_target``.
    Windows whose target lies outside their split are dropped unless ``keep_unlabeled`` is set.
    """
    require_positive_ints(length=length, horizon=horizon)
    series_window = Window.partitionBy(*keys).orderBy(order)

    def lead(column: str, offset: int) -> Column:
        return F.lead(column, offset).over(series_window) if offset else col(column)

    def is_same_split(offset: int) -> Column:
        return lead("split", offset) == col("split")

    target_offset = length - 1 + horizon
    target_cols = {"y": "value", **{f"target_{name}": name for name in from_target}}
    windows_df = series_df.filter(col("value").isNotNull()).withColumns(
        {
            "start_idx": col("idx"),
            "x": array(*[lead("value", offset) for offset in range(length)]),
            **{
                alias: when(is_same_split(target_offset), lead(source, target_offset))
                for alias, source in target_cols.items()
            },
            "_whole": is_same_split(length - 1 if keep_unlabeled else target_offset),
        }
    )
    return windows_df.filter("_whole").drop("_whole")


def latest_windows(
    daily: DataFrame,
    keys: Sequence[str] = (),
    length: int = WINDOW_LENGTH,
    scalers_df: DataFrame | None = None,
) -> DataFrame:
    """Return each series' latest window ``x``, with ``days``, ``last_date`` and ``last_close``.

    The window is scaled by the range in ``scalers_df`` if present, otherwise by the series' own.
    For a series with no usable window, ``left_out`` holds the reason.
    """
    date_desc_window = Window.partitionBy(*keys).orderBy(desc("date"))
    recent_close = when(col("_age") <= length, struct("date", "close"))
    latest_df = (
        daily.withColumn("_age", row_number().over(date_desc_window))
        .groupBy(*keys)
        .agg(
            count("*").alias("days"),
            F.min("close").alias("lo"),
            F.max("close").alias("hi"),
            F.max("date").alias("last_date"),
            max_by("close", "date").alias("last_close"),
            sort_array(collect_list(recent_close))["close"].alias("x"),
        )
    )
    if scalers_df is not None:
        latest_df = with_stored_range(latest_df, scalers_df, keys)
    exclusion_reason = when(col("days") < length, "too_short").when(
        ~has_nonzero_range(), "constant"
    )
    return latest_df.withColumns(
        {"x": transform("x", scaled), "left_out": exclusion_reason}
    )
