"""DuckDB reference queries for the jobs in ``forecasts``."""

from pricecast.plans.inputs_sql import (
    BAR_DAYS,
    SYMBOL_DAYS,
    TICK_SERIES,
    error_metrics_sql,
    forecasts,
    series,
    windows,
)

FORECAST_CLOSE = "lo + y_pred * (hi - lo) AS forecast_close"


def latest_windows_sql(source: str) -> str:
    """Build a subquery that selects each instrument's last ten scaled closes as ``x``."""
    return f"""(
        SELECT symbol, lo, hi, n AS days, max(date) AS last_date,
               arg_max(close, date) AS last_close, list(value ORDER BY date)[-10:] AS x
        FROM {series(source)} WHERE value IS NOT NULL AND n >= 10 GROUP BY ALL)"""


NEXT_DAY_CLOSE_FORECAST = f"""
    WITH RECURSIVE {forecasts(latest_windows_sql(SYMBOL_DAYS))}
    SELECT symbol, last_date, last_close, y_pred, {FORECAST_CLOSE} FROM forecasts"""

_SHIFTED = "(SELECT symbol, lo, hi, last_date, x[2:] || [y_pred] AS x FROM day{})"
_LATER_DAYS = ", ".join(
    forecasts(_SHIFTED.format(day - 1), f"day{day}") for day in range(2, 6)
)
_ALL_DAYS = " UNION ALL BY NAME ".join(
    f"SELECT {day} AS days_ahead, * FROM day{day}" for day in range(1, 6)
)

MULTI_DAY_CLOSE_FORECAST = f"""
    WITH RECURSIVE {forecasts(latest_windows_sql(BAR_DAYS), "day1")}, {_LATER_DAYS}
    SELECT symbol, days_ahead, last_date, y_pred, {FORECAST_CLOSE} FROM ({_ALL_DAYS})"""

SYMBOL_FORECAST_VS_OBSERVED = f"""
    WITH RECURSIVE {forecasts(windows(series(BAR_DAYS)))}
    SELECT symbol, date AS target_date, split, y, y_pred, close, {FORECAST_CLOSE} FROM forecasts"""

LONG_SERIES_FORECAST_ERRORS = f"""
    WITH RECURSIVE {forecasts(windows(TICK_SERIES, "true"))}
    SELECT split, date_trunc('month', ts)::DATE AS month, {error_metrics_sql("y - y_pred")}
    FROM forecasts GROUP BY ALL"""
