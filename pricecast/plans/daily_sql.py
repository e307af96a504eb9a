"""DuckDB reference queries for the jobs in ``daily``."""

from pricecast.plans.inputs_sql import (
    MARKET_DAYS,
    PARSED_ROWS,
    SYMBOL_DAYS,
    VALID_TICKS,
    format_per_price,
)

TYPED_PRICE_ROWS = f"""
    SELECT symbol, date, open, high, low, close,
           list_filter([if(date_bad, 'date', NULL), {format_per_price("if({p}_bad, '{p}', NULL)")}],
                       lambda name: name NOTNULL) AS malformed_fields
    FROM {PARSED_ROWS}"""

DAILY_MARKET_FEATURES = f"SELECT * FROM {MARKET_DAYS}"

DAILY_SYMBOL_FEATURES = f"SELECT *, (close_open >= 0)::INT AS label FROM {SYMBOL_DAYS}"

TICKS_TO_DAILY_FEATURES = f"""
    SELECT date, open, high, low, close, round(close - open, 9) AS close_open,
           round(high - low, 9) AS high_low, (close_open >= 0)::INT AS label, ticks
    FROM (SELECT ts::DATE AS date, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
                 min(price) AS low, last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
          FROM {VALID_TICKS} GROUP BY ALL)"""

_PRICE_FIELD = "SELECT symbol, '{p}', {p}_text, {p} IS NOT NULL, {p}_bad FROM typed"

PRICE_FIELD_QUALITY = f"""
    WITH typed AS {PARSED_ROWS},
    fields(symbol, field, text, valid, bad) AS (
        SELECT symbol, 'date', date_text, date IS NOT NULL, date_bad FROM typed UNION ALL
        {format_per_price(_PRICE_FIELD, " UNION ALL ")})
    SELECT symbol, field, count(*) FILTER (valid) AS n_valid,
           count(*) FILTER (NOT valid AND NOT bad) AS n_missing,
           count(*) FILTER (bad) AS n_malformed, min(text) FILTER (bad) AS example
    FROM fields GROUP BY ALL"""

DROPPED_DAYS_REPORT = f"""
    SELECT symbol, date, count(*) AS n_rows,
           list_filter([{format_per_price("if(count({p}) = 0, '{p}', NULL)")}], lambda p: p NOTNULL)
               AS lacking,
           date NOT IN (SELECT date FROM {MARKET_DAYS}) AS market_too
    FROM {PARSED_ROWS} WHERE symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY symbol, date HAVING len(lacking) > 0"""
