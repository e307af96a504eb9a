"""SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output for the tests, favouring simplicity over
scalability. They read the input tables by name.
"""

PRICES = ("open", "high", "low", "close")


def format_per_price(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("{p}", price) for price in PRICES)


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_fields_sql(source: str) -> str:
    """Parse string fields, keeping raw values in ``<field>_text`` and flagging ``<field>_bad``."""
    number_regex = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    price = finite_or_null_sql("try_cast(trim({p}_text, ' ') AS DOUBLE)")
    parsed = f"CASE WHEN regexp_full_match(trim({{p}}_text, ' '), '{number_regex}') THEN {price} END"
    is_present = "lower(trim(coalesce({p}_text, ''), ' ')) NOT IN ('', 'nan')"
    return f"""(
        SELECT *, date IS NULL AND trim(coalesce(date_text, ''), ' ') <> '' AS date_bad,
               {format_per_price("{p} IS NULL AND " + is_present + " AS {p}_bad")}
        FROM (
            SELECT *, {format_per_price(parsed + " AS {p}")},
                   CASE WHEN regexp_full_match(date_text, ' *[0-9]{{4}}(-[0-9][0-9]?){{2}} *')
                         AND NOT contains(date_text, '0000')
                        THEN try_cast(trim(date_text, ' ') AS DATE) END AS date
            FROM (SELECT * RENAME (date AS date_text, {format_per_price("{p} AS {p}_text")})
                  FROM {source})))"""


def days(source: str, keys: str = "symbol, date", extra_aggs: str = "") -> str:
    """Average prices by day, dropping incomplete days. ``extra_aggs`` needs a leading comma."""
    return f"""(
        SELECT *, round(close - open, 9) AS close_open, round(high - low, 9) AS high_low
        FROM (SELECT {keys}, {format_per_price(f"avg({finite_or_null_sql('{p}')}) AS {{p}}")} {extra_aggs}
              FROM {source} GROUP BY {keys})
        WHERE COLUMNS(*) IS NOT NULL)"""


def series(
    source: str, key: str = "symbol", order: str = "date", price: str = "close"
) -> str:
    """Add ``idx``, the min-max range, the scaled ``value`` and the chronological ``split``."""
    return f"""(
        SELECT *, CASE WHEN hi - lo >= 1e-9 THEN ({price} - lo) / (hi - lo) END AS value,
               if(idx >= n - (n + 4) // 5, 'test', 'train') AS split
        FROM (SELECT *, row_number() OVER (whole ORDER BY {order}) - 1 AS idx,
                     count(*) OVER whole AS n,
                     min({price}) OVER whole AS lo, max({price}) OVER whole AS hi
              FROM {source} WINDOW whole AS (PARTITION BY {key})))"""


def windows(source: str, key: str = "symbol") -> str:
    """Build sliding windows with target ``y`` and the ten preceding values as ``x``."""
    return f"""(
        SELECT *, idx - 10 AS start_idx, value AS y,
               list(value) OVER (PARTITION BY {key}, split ORDER BY idx
                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
        FROM {source} WHERE value IS NOT NULL QUALIFY len(x) = 10)"""


def random_split_sql(source: str, key: str = "symbol", row_id: str = "bar_id") -> str:
    """Add ``draw``, a zero-based rank in seeded random order, and the resulting ``split``."""
    return f"""(
        SELECT *, if(draw < (count(*) OVER (PARTITION BY {key}) + 4) // 5, 'test', 'train') AS split
        FROM (SELECT *, row_number() OVER (PARTITION BY {key}
                                           ORDER BY md5('23|' || {row_id}), {row_id}) - 1 AS draw
              FROM {source}))"""


def forecasts(
    source: str, name: str = "forecasts", first: int = 1, models: str = ""
) -> str:
    """Build recursive CTEs for the LSTM forward pass. ``name`` adds ``y_pred`` and the final hidden
    state ``h`` to the source; ``<name>_steps`` holds the state at each step. If ``models`` names a
    weights table with a ``model`` column, each row is scored by its matching model."""
    weights = models or "(SELECT 'shared' AS model, * FROM shared_weights)"
    rows = source if models else f"(SELECT 'shared' AS model, * FROM {source})"
    gate_weights = ", ".join(
        f"any_value(w) FILTER (part = '{gate}') AS w_{gate}" for gate in "figo"
    )
    f, i, o = (f"1 / (1 + exp(-list_dot_product(w_{gate}, z)))" for gate in "fio")
    return f"""
    {name}_input AS MATERIALIZED (FROM {rows}),
    {name}_rows AS (
        SELECT model, tensor[3] AS part, i AS unit, list(value ORDER BY tensor DESC, j) AS w
        FROM {weights} GROUP BY ALL),
    {name}_units AS MATERIALIZED (SELECT model, unit, {gate_weights} FROM {name}_rows GROUP BY ALL),
    {name}_steps(model, x, step, f, i, g, o, c, h) AS (
        SELECT DISTINCT model, x, {first - 1}, zeros, zeros, zeros, zeros, zeros, zeros
        FROM {name}_input
        JOIN (SELECT model, list(0::DOUBLE) AS zeros FROM {name}_units GROUP BY ALL) USING (model)
        UNION ALL
        SELECT model, x, step + 1, list(forget ORDER BY unit), list(admit ORDER BY unit),
               list(candidate ORDER BY unit), list(emit ORDER BY unit), list(cell ORDER BY unit),
               list(emit * tanh(cell) ORDER BY unit)
        FROM (SELECT model, x, step, unit, {f} AS forget, {i} AS admit, {o} AS emit,
                     tanh(list_dot_product(w_g, z)) AS candidate,
                     forget * c[unit + 1] + admit * candidate AS cell
              FROM (SELECT model, x, step, c, h || [x[step + 2], 1] AS z
                    FROM {name}_steps WHERE step < 9)
              JOIN {name}_units USING (model))
        GROUP BY model, x, step),
    {name} AS (
        SELECT {name}_input.*, h, list_dot_product(w, h || [1]) AS y_pred
        FROM {name}_input JOIN {name}_steps USING (model, x) JOIN {name}_rows USING (model)
        WHERE step = 9 AND part = 'y')"""


def error_metrics_sql(error: str) -> str:
    return f"""count({error}) AS n, sum(({error}) ^ 2) / 2 AS half_sse,
               sqrt(avg(({error}) ^ 2)) AS rmse, avg(abs({error})) AS mae"""


def complete(source: str) -> str:
    """Filter to bars with a symbol, a date and four finite prices, and add ``label``."""
    return f"""(
        SELECT *, (close >= open)::INT AS label FROM {source}
        WHERE symbol IS NOT NULL AND date IS NOT NULL AND {format_per_price("isfinite({p})", " AND ")})"""


PARSED_ROWS = parse_fields_sql("price_rows")
MARKET_DAYS = days(PARSED_ROWS, "date")
SYMBOL_DAYS = days(PARSED_ROWS)
BAR_DAYS = days("price_bars")
COMPLETE_BARS = complete("price_bars")
FINITE_PRICES = format_per_price(finite_or_null_sql("{p}") + " AS {p}")
VALID_TICKS = "(FROM index_ticks WHERE ts IS NOT NULL AND isfinite(price))"
TICK_SERIES = series(VALID_TICKS, "true", "ts, tick_id", "price")
IS_VALID_WINDOW = "len(x) = 10 AND len(list_filter(x, lambda v: isfinite(v))) = 10"
VALID_WINDOWS = f"(SELECT * REPLACE ({finite_or_null_sql('y')} AS y) FROM model_windows WHERE {IS_VALID_WINDOW})"
