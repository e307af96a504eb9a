"""DuckDB reference queries for the jobs in ``deliveries``."""

from pricecast.plans.inputs_sql import (
    PARSED_ROWS,
    days,
    format_per_price,
    parse_fields_sql,
)

FILES = """(
    SELECT *, list_filter(['date', 'open', 'high', 'low', 'close'],
                          lambda c: len(list_filter(header, lambda h: h = c)) <> 1) AS bad_columns
    FROM (
        SELECT file_id, file_name, arrived_at, coalesce(lines[1], []) AS header, lines[2:] AS body
        FROM (
            SELECT *, [[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)]
                       FOR line IN regexp_split_to_array(
                           if(content[1] = chr(65279), content[2:], content), '\\r?\\n')
                       IF trim(line, ' ') <> ''] AS lines
            FROM price_files)))"""

_FIELD = "nullif(fields[list_position(header, '{p}')], '') AS {p}"

LINES = parse_fields_sql(
    f"""(
    SELECT file_id, {_FIELD.format(p="symbol")}, {_FIELD.format(p="date")}, {format_per_price(_FIELD)}
    FROM (SELECT file_id, header, unnest(body) AS fields FROM {FILES} WHERE bad_columns = []))"""
)

PRICE_CSV_VALIDATION = f"""
    SELECT file_id,
           CASE WHEN bad_columns <> [] THEN 'bad_header' WHEN prices > 0 THEN 'malformed_price'
                WHEN dates > 0 THEN 'malformed_date' ELSE 'ok' END AS status,
           bad_columns, len(body) AS data_lines,
           if(bad_columns = [], coalesce(prices, 0), NULL)::BIGINT AS malformed_prices,
           if(bad_columns = [], coalesce(dates, 0), NULL)::BIGINT AS malformed_dates
    FROM {FILES} LEFT JOIN (
        SELECT file_id, sum({format_per_price("{p}_bad::INT", " + ")}) AS prices,
               sum(date_bad::INT) AS dates
        FROM {LINES} GROUP BY ALL) USING (file_id)"""

_COUNTS = (
    ", count(*) FILTER (old) AS n_history, count(*) FILTER (NOT old) AS n_delivered"
)

DAILY_FEATURES_INCREMENTAL = f"""
    WITH counted AS (
        SELECT file_id FROM {FILES} WHERE bad_columns = []
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY (arrived_at, file_id) DESC) = 1),
    everything AS (
        SELECT date, open, high, low, close, true AS old FROM {PARSED_ROWS} UNION ALL
        SELECT date, open, high, low, close, false FROM {LINES} JOIN counted USING (file_id))
    SELECT date, open, high, low, close, close_open, high_low, n_history, n_delivered
    FROM {days("everything", "date", _COUNTS)}"""
