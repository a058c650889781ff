"""SQL (DuckDB dialect) stating the results of the storing ingest jobs, used to test them."""

from tickwright.plans.fetching_sql import BAR_NAMES, FETCH_VERDICTS

INGEST_PRICES_APPEND_SQL = FETCH_VERDICTS + f"SELECT {BAR_NAMES} FROM typed_bars"

INGEST_PRICES_PREVIEW_SQL = INGEST_PRICES_APPEND_SQL

INGEST_ALL_MARKETS_SQL = FETCH_VERDICTS + f"""
SELECT coalesce(m.market, 'default') AS market, {', '.join('b.' + c for c in BAR_NAMES.split(', '))}
FROM typed_bars b JOIN price_requests r ON b.request_id = r.request_id
LEFT JOIN symbol_markets m ON r.data_id = m.stock_id
"""

APPEND_LOAD_CHECK_SQL = FETCH_VERDICTS + "SELECT stock_id, count(*) AS cnt FROM typed_bars GROUP BY stock_id"

_WINNERS = f""",
winners AS (
  SELECT {BAR_NAMES} FROM typed_bars
  QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1),
after AS (
  SELECT {BAR_NAMES} FROM stored_prices s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.stock_id = s.stock_id AND w.date = s.date)
  UNION ALL SELECT {BAR_NAMES} FROM winners)
"""

INGEST_PRICES_UPSERT_SQL = FETCH_VERDICTS + _WINNERS + "SELECT * FROM after"

VERIFY_LOAD_COUNTS_SQL = FETCH_VERDICTS + _WINNERS + """,
inc AS (SELECT DISTINCT stock_id, date FROM typed_bars),
syms AS (SELECT stock_id FROM stored_prices UNION SELECT stock_id FROM inc),
stats AS (
  SELECT y.stock_id,
    (SELECT count(*) FROM stored_prices s WHERE s.stock_id = y.stock_id) AS rows_before,
    (SELECT count(*) FROM inc i WHERE i.stock_id = y.stock_id) AS incoming_dates,
    (SELECT count(*) FROM inc i JOIN stored_prices s ON i.stock_id = s.stock_id AND i.date = s.date
      WHERE i.stock_id = y.stock_id) AS replaced_keys,
    (SELECT count(*) FROM after a WHERE a.stock_id = y.stock_id) AS rows_after
  FROM syms y)
SELECT stock_id, rows_before, incoming_dates, replaced_keys, incoming_dates - replaced_keys AS new_keys, rows_after
FROM stats
"""

_VALUES = ["Trading_Volume", "Trading_money", "open", "max", "min", "close", "spread", "Trading_turnover"]

UPSERT_CHANGE_LOG_SQL = FETCH_VERDICTS + _WINNERS + f"""
SELECT * FROM (
  SELECT w.stock_id, w.date,
         list_filter([{', '.join(f"CASE WHEN w.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _VALUES)}],
                     lambda x: x IS NOT NULL) AS changed,
         s.close AS old_close, w.close AS new_close
  FROM winners w JOIN stored_prices s ON w.stock_id = s.stock_id AND w.date = s.date)
WHERE len(changed) > 0
"""

EXPORT_PRICES_SQL = FETCH_VERDICTS + f""",
last AS (
  SELECT data_id, request_id FROM verdicts WHERE accepted AND data_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT l.data_id, CAST(b.pos + 1 AS INTEGER) AS line, {', '.join('b.' + c for c in BAR_NAMES.split(', '))}
FROM last l JOIN typed_bars b ON l.request_id = b.request_id
"""

APPEND_DUPLICATE_REPORT_SQL = FETCH_VERDICTS + f"""
SELECT stock_id, date, count(*) AS copies, count(DISTINCT row({BAR_NAMES})) AS variants
FROM typed_bars GROUP BY stock_id, date HAVING count(*) > 1
"""

UPSERT_PRICE_POINTS_SQL = """
SELECT stock_id, date, price FROM quote_updates
QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) = 1
"""
