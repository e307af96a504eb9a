"""DuckDB reference queries for the jobs in ``bars``."""

from pricecast.plans.inputs_sql import BAR_DAYS, FINITE_PRICES, days, format_per_price

LATEST_UPDATES = """(
    FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY sent_at DESC, update_id DESC) = 1)"""

BARS_APPLY_UPDATES = f"""
    SELECT bar_id, symbol, date, {FINITE_PRICES}, 'kept' AS origin
    FROM price_bars ANTI JOIN bar_updates USING (bar_id)
    UNION ALL
    SELECT bar_id, symbol, date, {FINITE_PRICES},
           if(bar_id IN (SELECT bar_id FROM price_bars), 'updated', 'inserted')
    FROM {LATEST_UPDATES} WHERE NOT deleted"""

UPDATED_DAYS = days(f"({BARS_APPLY_UPDATES})")

DAILY_FEATURES_RESTATED = f"""
    SELECT symbol, date,
           CASE WHEN a.close IS NULL THEN 'added' WHEN b.close IS NULL THEN 'removed'
                WHEN {format_per_price("abs(a.{p} - b.{p}) > 1e-9", " OR ")} THEN 'changed' END AS change,
           a.close AS old_close, b.close AS new_close,
           (a.close_open >= 0)::INT AS old_label, (b.close_open >= 0)::INT AS new_label
    FROM {BAR_DAYS} a FULL JOIN {UPDATED_DAYS} b USING (symbol, date)
    WHERE change IS NOT NULL"""
