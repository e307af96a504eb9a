"""DuckDB reference queries for the exact (non-approximate) jobs in ``scoring``."""

from pricecast.plans.inputs_sql import VALID_WINDOWS, forecasts

MODEL_STORE_CHECK = """
    WITH sized AS (
        SELECT *, count(*) FILTER (tensor = 'w_y') OVER (PARTITION BY series_id) AS h
        FROM series_weights),
    judged AS (
        SELECT *, i >= 0 AND j >= 0 AND CASE
                   WHEN tensor IN ('w_f', 'w_i', 'w_g', 'w_o') THEN i < h AND j <= h
                   WHEN tensor IN ('b_f', 'b_i', 'b_g', 'b_o') THEN i < h AND j = 0
                   WHEN tensor = 'w_y' THEN i = 0 AND j < h
                   ELSE tensor = 'b_y' AND i = 0 AND j = 0 END AS expected
        FROM sized),
    faults AS (
        SELECT series_id, h, 4 * h * (h + 2) + h + 1 - count(*) FILTER (expected) AS absent,
               count(*) FILTER (NOT expected) AS stray,
               count(*) FILTER (expected AND NOT isfinite(value)) AS not_finite
        FROM judged GROUP BY series_id, h)
    SELECT series_id,
           CASE WHEN h IS NULL THEN 'no_model'
                WHEN h > 0 AND absent + stray + not_finite = 0 THEN 'complete'
                ELSE 'damaged' END AS status,
           coalesce(h, 0)::INT AS hidden_units, coalesce(absent, 0) AS n_absent,
           coalesce(stray, 0) AS n_stray, coalesce(not_finite, 0) AS n_not_finite,
           coalesce(n, 0) AS n_windows
    FROM faults FULL JOIN (SELECT series_id, count(*) AS n FROM model_windows GROUP BY ALL)
    USING (series_id)"""

LSTM_STATES = f"""
    WITH RECURSIVE {forecasts(VALID_WINDOWS)}
    SELECT window_id, step, unnest(range(len(h)))::INT AS unit, unnest(f) AS forget_gate,
           unnest(i) AS input_gate, unnest(g) AS candidate, unnest(o) AS output_gate,
           unnest(c) AS cell, unnest(h) AS hidden
    FROM forecasts_input JOIN forecasts_steps USING (x) WHERE step > 0"""

LSTM_WINDOW_ENCODINGS = f"""
    WITH RECURSIVE {forecasts(VALID_WINDOWS)}
    SELECT window_id, series_id, h AS encoding FROM forecasts"""

LSTM_SCORE_SHARED = f"""
    WITH RECURSIVE {forecasts(VALID_WINDOWS, "nine")}, {forecasts(VALID_WINDOWS, "ten", first=0)}
    SELECT window_id, nine.y_pred, ten.y_pred AS y_pred_all_inputs,
           nine.y - nine.y_pred AS residual
    FROM nine JOIN ten USING (window_id)"""

LSTM_SCORE_PER_SERIES = f"""
    WITH RECURSIVE sound AS (SELECT series_id FROM ({MODEL_STORE_CHECK}) WHERE status = 'complete'),
    models AS (
        SELECT 'shared' AS model, tensor, i, j, value FROM shared_weights UNION ALL
        SELECT series_id::VARCHAR, tensor, i, j, value
        FROM series_weights JOIN sound USING (series_id)),
    assigned AS (
        SELECT *, if(series_id IN (FROM sound), series_id::VARCHAR, 'shared') AS model
        FROM {VALID_WINDOWS}),
    {forecasts("assigned", models="models")}
    SELECT window_id, series_id, if(model = 'shared', 'shared', 'own') AS model,
           len(h)::INT AS hidden_units, y_pred
    FROM forecasts"""

BEST_MODEL_PER_SERIES = f"""
    SELECT *, CASE least(naive_rmse, shared_rmse, own_rmse)
                  WHEN naive_rmse THEN 'naive' WHEN shared_rmse THEN 'shared' ELSE 'own' END AS best
    FROM (
        SELECT w.series_id, count(*) AS n, sqrt(avg((y - x[10]) ^ 2)) AS naive_rmse,
               sqrt(avg(residual ^ 2)) AS shared_rmse,
               sqrt(avg((y - own.y_pred) ^ 2) FILTER (model = 'own')) AS own_rmse
        FROM model_windows w JOIN ({LSTM_SCORE_SHARED}) USING (window_id)
        JOIN ({LSTM_SCORE_PER_SERIES}) own USING (window_id)
        WHERE split = 'test' AND isfinite(y) GROUP BY ALL)"""
