"""DuckDB reference queries for the jobs in ``series``."""

from pricecast.plans.inputs_sql import (
    BAR_DAYS,
    SYMBOL_DAYS,
    TICK_SERIES,
    error_metrics_sql,
    series,
    random_split_sql,
    windows,
)

RANDOM_HOLDOUT_SPLIT = (
    f"SELECT bar_id, symbol, date, split FROM {random_split_sql('price_bars', 'true')}"
)

SYMBOL_CLOSE_RANGE = f"""
    SELECT symbol, count(*) AS days, min(close) AS lo, max(close) AS hi,
           if(hi - lo < 1e-9, 0, round(hi - lo, 9)) AS span
    FROM {BAR_DAYS} GROUP BY symbol"""

SYMBOL_SCALED_SERIES = (
    f"SELECT symbol, date, idx, close, value, split FROM {series(BAR_DAYS)}"
)

SYMBOL_SCALED_TRAIN_ONLY = f"""
    WITH split_days AS (SELECT symbol, date, close, split FROM {series(BAR_DAYS)})
    SELECT symbol, date, close, lo, hi,
           CASE WHEN hi - lo >= 1e-9 THEN (close - lo) / (hi - lo) END AS value,
           coalesce(lo - close > 1e-9 OR close - hi > 1e-9, false) AS outside
    FROM split_days LEFT JOIN (
        SELECT symbol, min(close) AS lo, max(close) AS hi
        FROM split_days WHERE split = 'train' GROUP BY symbol) USING (symbol)
    WHERE split = 'test'"""

SYMBOL_TRAINING_WINDOWS = f"""
    SELECT symbol, start_idx, split, date AS target_date, x, y
    FROM {windows(series(SYMBOL_DAYS))}"""

SYMBOL_HORIZON_WINDOWS = f"""
    SELECT symbol, idx AS start_idx, split, lead(date, 24) OVER onward AS target_date,
           list(value) OVER (onward ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS x,
           lead(value, 24) OVER onward AS y
    FROM {series(BAR_DAYS)} WHERE value IS NOT NULL
    WINDOW onward AS (PARTITION BY symbol, split ORDER BY idx) QUALIFY len(x) = 20"""

NAIVE_FORECAST_ERRORS = f"""
    SELECT symbol, split, {error_metrics_sql("y - x[10]")}
    FROM {windows(series(SYMBOL_DAYS))} GROUP BY ALL"""

LONG_SERIES_SCALED_SPLIT = f"SELECT tick_id, idx, value, split FROM {TICK_SERIES}"

LONG_SERIES_WINDOWS = f"""
    SELECT start_idx, split, tick_id AS target_tick_id, x, y FROM {windows(TICK_SERIES, "true")}"""
