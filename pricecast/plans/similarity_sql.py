"""Brute-force DuckDB reference queries for the exact (non-approximate) jobs in ``similarity``."""

from pricecast.plans.inputs_sql import (
    BAR_DAYS,
    COMPLETE_BARS,
    VALID_WINDOWS,
    format_per_price,
    random_split_sql,
)

SAME_SYMBOL = "q.symbol = c.symbol"
HOLDOUT_CONDITION = "q.split = 'test' AND c.split = 'train'"


def neighbors(
    queries: str,
    candidates: str,
    join_condition: str,
    query_id: str = "q.bar_id",
    neighbor_id: str = "c.bar_id",
    distance: str = "abs(q.open - c.open)",
    label: str = "c.label",
    k: int = 7,
) -> str:
    """Join each query ``q`` to its k nearest candidates ``c``, with rank, id, label and distance."""
    return f"""(
        SELECT q.*, {neighbor_id} AS neighbor_id, {label} AS neighbor_label,
               round({distance}, 9) AS distance,
               row_number() OVER (PARTITION BY {query_id} ORDER BY distance, neighbor_id)::INT
                   AS rank
        FROM {queries} q JOIN {candidates} c ON {join_condition} QUALIFY rank <= {k})"""


QUOTE_PAIR_DISTANCES = f"""
    SELECT quote_id, date, round(abs(q.open - c.open), 9) AS distance,
           (close_open >= 0)::INT AS label
    FROM open_quotes q JOIN {BAR_DAYS} c USING (symbol) WHERE isfinite(q.open)"""

QUOTE_NEAREST_DAYS = f"""
    SELECT symbol, quote_id,
           row_number() OVER (PARTITION BY quote_id ORDER BY distance, date)::INT AS rank,
           date, distance, close_open
    FROM ({QUOTE_PAIR_DISTANCES}) JOIN open_quotes USING (quote_id)
    JOIN {BAR_DAYS} USING (symbol, date) QUALIFY rank <= 7"""

KNN_NEIGHBORS = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS)}
    SELECT bar_id, rank, neighbor_id, distance, neighbor_label
    FROM {neighbors("bars", "bars", f"{SAME_SYMBOL} AND {HOLDOUT_CONDITION}")}"""

_PRICE_DISTANCE = f"sqrt({format_per_price('(q.{p} - c.{p}) ^ 2', ' + ')})"

KNN_NEIGHBORS_MULTI_FEATURE = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS)}
    SELECT bar_id, rank, neighbor_id, distance
    FROM {neighbors("bars", "bars", f"{SAME_SYMBOL} AND {HOLDOUT_CONDITION}", distance=_PRICE_DISTANCE)}"""

_ANALOGS = neighbors(
    "usable",
    "usable",
    f"q.series_id = c.series_id AND c.y IS NOT NULL AND {HOLDOUT_CONDITION}",
    query_id="q.window_id",
    neighbor_id="c.window_id",
    distance="list_distance(q.x, c.x)",
    label="c.y",
)

WINDOW_ANALOG_FORECAST = f"""
    WITH usable AS MATERIALIZED {VALID_WINDOWS}
    SELECT window_id, series_id, list(neighbor_id ORDER BY rank) AS neighbor_ids,
           avg(neighbor_label) AS y_pred, y
    FROM {_ANALOGS} GROUP BY ALL"""
