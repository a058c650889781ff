"""SQL (DuckDB dialect) stating the results of the stored-table reports, used to test them."""

COUNT_BY_SYMBOL_SQL = "SELECT stock_id, count(*) AS cnt FROM stored_prices GROUP BY stock_id"

SYMBOL_DATE_FILTER_SQL = """
SELECT * FROM stored_prices
WHERE stock_id IN ('0066', '0007L', '1001') AND date BETWEEN DATE '2024-03-01' AND DATE '2024-06-28'
"""

LAYOUT_CONVERT_SQL = """
SELECT stock_id AS StockID, Trading_Volume AS TradeVolume, Trading_turnover AS "Transaction",
       Trading_money AS TradeValue, open AS Open, max AS Max, min AS Min, close AS Close, spread AS Change,
       date AS Date
FROM stored_prices
"""

SYMBOL_COVERAGE_SQL = """
WITH days AS (SELECT DISTINCT date FROM stored_prices),
s AS (SELECT stock_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
             count(DISTINCT date) AS d FROM stored_prices GROUP BY stock_id)
SELECT stock_id, first_date, last_date, rows,
       (SELECT count(*) FROM days WHERE date BETWEEN s.first_date AND s.last_date) - d AS missing_days
FROM s
"""

STALE_SYMBOLS_SQL = """
WITH days AS (SELECT DISTINCT date FROM stored_prices),
last AS (SELECT stock_id, max(date) AS last_date FROM stored_prices GROUP BY stock_id),
syms AS (SELECT stock_id FROM symbol_markets UNION SELECT stock_id FROM stored_prices),
res AS (
  SELECT s.stock_id, coalesce(m.market, 'default') AS market, l.last_date,
         (SELECT count(*) FROM days d WHERE l.last_date IS NULL OR d.date > l.last_date) AS days_behind
  FROM syms s LEFT JOIN last l ON s.stock_id = l.stock_id LEFT JOIN symbol_markets m ON s.stock_id = m.stock_id)
SELECT * FROM res WHERE days_behind > 0
"""

MARKET_ROW_COUNTS_SQL = """
SELECT coalesce(m.market, 'default') AS market, count(DISTINCT p.stock_id) AS symbols, count(*) AS rows,
       min(p.date) AS first_date, max(p.date) AS last_date
FROM stored_prices p LEFT JOIN symbol_markets m ON p.stock_id = m.stock_id
GROUP BY coalesce(m.market, 'default')
"""

LATE_UPDATE_REPORT_SQL = """
WITH u AS (
  SELECT DISTINCT seq, stock_id,
         date_diff('day', date, CAST((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)) AS delay
  FROM quote_updates)
SELECT stock_id, count(DISTINCT seq) AS updates, count(DISTINCT seq) FILTER (WHERE delay >= 1) AS late,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM u GROUP BY stock_id
"""
