"""DuckDB reference queries for the jobs in ``direction``, using brute-force k-NN search."""

from pricecast.plans.inputs_sql import (
    BAR_DAYS,
    COMPLETE_BARS,
    MARKET_DAYS,
    SYMBOL_DAYS,
    forecasts,
    series,
    random_split_sql,
    windows,
)
from pricecast.plans.similarity_sql import HOLDOUT_CONDITION, SAME_SYMBOL, neighbors

ACCURACY = "count(*) AS n, count(*) FILTER (prediction = label) AS correct, correct / n AS accuracy"
_TRAIN_CANDIDATE_CONDITION = f"{SAME_SYMBOL} AND c.split = 'train'"


def votes_sql(neighbors_sql: str, group_cols: str) -> str:
    """Build a subquery that aggregates neighbour votes, grouped by ``group_cols``."""
    return f"""(
        SELECT {group_cols}, sum(neighbor_label)::INT AS n_up, (count(*) - n_up)::INT AS n_down,
               (n_up >= n_down)::INT AS prediction, max(distance) AS max_distance
        FROM {neighbors_sql} GROUP BY {group_cols})"""


def _with_label_sql(days_sql: str) -> str:
    return f"(SELECT *, (close_open >= 0)::INT AS label FROM {days_sql})"


_MARKET_NEIGHBORS = neighbors("days", "days", "c.split = 'train'", "q.date", "c.date")

MARKET_DIRECTION_VOTES = f"""
    WITH days AS MATERIALIZED {random_split_sql(_with_label_sql(MARKET_DAYS), "true", "date")}
    SELECT date, split, open, n_up, n_down, prediction, label
    FROM {votes_sql(_MARKET_NEIGHBORS, "date, split, open, label")}"""

MARKET_DIRECTION_ACCURACY = f"""
    SELECT split, {ACCURACY} FROM ({MARKET_DIRECTION_VOTES}) GROUP BY split"""

_DAY_NEIGHBORS = neighbors(
    "days", "days", _TRAIN_CANDIDATE_CONDITION, "q.symbol, q.date", "c.date"
)

SYMBOL_DIRECTION_ACCURACY = f"""
    WITH days AS MATERIALIZED {random_split_sql(_with_label_sql(SYMBOL_DAYS), "symbol", "date")}
    SELECT symbol, split, {ACCURACY}
    FROM {votes_sql(_DAY_NEIGHBORS, "symbol, date, split, label")} GROUP BY symbol, split"""

KNN_OUTCOME_COUNTS = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS)}
    SELECT symbol, split, prediction, label, count(*) AS n
    FROM {votes_sql(neighbors("bars", "bars", _TRAIN_CANDIDATE_CONDITION), "bar_id, symbol, split, label")}
    GROUP BY ALL"""

KNN_POOLED_PREDICTIONS = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS, "true")}
    SELECT bar_id, n_up, n_down, prediction, label
    FROM {votes_sql(neighbors("bars", "bars", HOLDOUT_CONDITION), "bar_id, label")}"""

_QUOTE_NEIGHBORS = neighbors(
    "open_quotes", COMPLETE_BARS, f"{SAME_SYMBOL} AND isfinite(q.open)", "q.quote_id"
)

KNN_CLASSIFY_QUOTES = f"""
    SELECT quote_id, coalesce(n_up, 0) AS n_up, coalesce(n_down, 0) AS n_down, prediction,
           max_distance
    FROM open_quotes LEFT JOIN {votes_sql(_QUOTE_NEIGHBORS, "quote_id")} USING (quote_id)"""

_LEAVE_ONE_OUT_NEIGHBORS = neighbors(
    "bars", "bars", f"{SAME_SYMBOL} AND q.bar_id <> c.bar_id"
)

KNN_LEAVE_ONE_OUT_ACCURACY = f"""
    WITH bars AS {COMPLETE_BARS}
    FROM (SELECT symbol, {ACCURACY} FROM {votes_sql(_LEAVE_ONE_OUT_NEIGHBORS, "bar_id, symbol, label")} GROUP BY symbol)
    JOIN (SELECT symbol, count(*) FILTER (prediction = label) AS correct_with_self
          FROM {votes_sql(neighbors("bars", "bars", SAME_SYMBOL), "bar_id, symbol, label")}
          GROUP BY symbol) USING (symbol)"""

_CHRONO_HOLDOUT_NEIGHBORS = neighbors(
    "bars", "bars", f"{SAME_SYMBOL} AND {HOLDOUT_CONDITION}"
)

KNN_CHRONO_ACCURACY = f"""
    WITH bars AS {series(COMPLETE_BARS, order="date, bar_id")}
    SELECT symbol, {ACCURACY}, majority_label,
           avg((label = majority_label)::INT) AS majority_accuracy
    FROM {votes_sql(_CHRONO_HOLDOUT_NEIGHBORS, "bar_id, symbol, label")}
    JOIN (SELECT symbol, (avg(label) >= 0.5)::INT AS majority_label
          FROM bars WHERE split = 'train' GROUP BY symbol) USING (symbol)
    GROUP BY symbol, majority_label"""

KNN_K_SWEEP = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS)},
    ranked AS (
        FROM {neighbors("bars", "bars", _TRAIN_CANDIDATE_CONDITION, k=25)} JOIN range(1, 26) ks(k) ON rank <= k)
    SELECT k::INT AS k, split, {ACCURACY}
    FROM {votes_sql("ranked", "k, bar_id, split, label")} GROUP BY k, split"""

KNN_CROSS_VALIDATED_K = f"""
    WITH bars AS {random_split_sql(COMPLETE_BARS)},
    ranked AS (
        FROM {neighbors("bars", "bars", f"{SAME_SYMBOL} AND q.draw % 5 <> c.draw % 5", k=15)}
        JOIN range(1, 16, 2) ks(k) ON rank <= k),
    scores AS (
        SELECT symbol, k, {ACCURACY}
        FROM {votes_sql("ranked", "k, bar_id, symbol, label")} GROUP BY symbol, k)
    SELECT symbol, n, first(k ORDER BY correct DESC, k)::INT AS best_k, max(accuracy) AS accuracy,
           max(scores.accuracy) FILTER (k = 7) AS accuracy_k7
    FROM scores GROUP BY symbol, n"""

_WALK_FORWARD_NEIGHBORS = neighbors(
    "bars", "bars", f"{SAME_SYMBOL} AND c.date < q.date"
)

KNN_WALK_FORWARD = f"""
    WITH bars AS {COMPLETE_BARS}
    SELECT bar_id, symbol, date, n_up, n_down, prediction, label
    FROM {votes_sql(_WALK_FORWARD_NEIGHBORS, "bar_id, symbol, date, label")}"""

_SPREAD_NEIGHBORS = neighbors(
    "split_examples",
    "split_examples",
    f"{SAME_SYMBOL} AND {HOLDOUT_CONDITION}",
    query_id="q.symbol, q.date",
    neighbor_id="c.date",
    distance="sqrt((q.close_open - c.close_open) ^ 2 + (q.high_low - c.high_low) ^ 2)",
)

KNN_NEXT_DAY_DIRECTION = f"""
    WITH examples AS (
        SELECT *, lead(date) OVER onward AS next_date,
               (lead(close_open) OVER onward >= 0)::INT AS label
        FROM {BAR_DAYS} WINDOW onward AS (PARTITION BY symbol ORDER BY date)
        QUALIFY next_date IS NOT NULL),
    split_examples AS MATERIALIZED {series("examples")}
    SELECT symbol, date, next_date, prediction, label
    FROM {votes_sql(_SPREAD_NEIGHBORS, "symbol, date, next_date, label")}"""

_EVALUATION_NEIGHBORS = neighbors(
    "judged", "days", _TRAIN_CANDIDATE_CONDITION, "q.symbol, q.date", "c.date"
)

DIRECTION_MODEL_COMPARISON = f"""
    WITH RECURSIVE days AS MATERIALIZED {series(_with_label_sql(BAR_DAYS))},
    {forecasts(f"(FROM {windows('days')} WHERE split = 'test')")},
    judged AS (
        SELECT symbol, date, open, label,
               (round(lo + y_pred * (hi - lo) - open, 9) >= 0)::INT = label AS lstm_right
        FROM forecasts)
    SELECT symbol, count(*) AS n, count(*) FILTER (prediction = label) AS knn_correct,
           count(*) FILTER (lstm_right) AS lstm_correct,
           count(*) FILTER (prediction = label AND lstm_right) AS both_correct
    FROM {votes_sql(_EVALUATION_NEIGHBORS, "symbol, date, label, lstm_right")} GROUP BY symbol"""
