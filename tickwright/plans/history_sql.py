"""SQL (DuckDB dialect) stating the results of the bar history jobs, used to test them."""

from tickwright.plans.fetching_sql import BAR_NAMES, FETCH_VERDICTS
from tickwright.plans.warehouse_sql import SCHEMA_CAST_SQL

MONTHLY_BARS_SQL = """
SELECT stock_id, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(open, date) FILTER (open IS NOT NULL AND NOT isnan(open)) AS open,
       max(max) FILTER (NOT isnan(max)) AS max, min(min) FILTER (NOT isnan(min)) AS min,
       arg_max(close, date) FILTER (close IS NOT NULL AND NOT isnan(close)) AS close,
       CAST(sum(Trading_Volume) AS BIGINT) AS Trading_Volume, CAST(sum(Trading_money) AS BIGINT) AS Trading_money,
       CAST(sum(Trading_turnover) AS BIGINT) AS Trading_turnover, count(*) AS days
FROM stored_prices GROUP BY ALL
"""

MARKET_DAY_SUMMARY_SQL = """
SELECT p.date, coalesce(m.market, 'default') AS market, count(*) AS symbols,
       count(*) FILTER (spread > 0 AND NOT isnan(spread)) AS advancing, count(*) FILTER (spread < 0) AS declining,
       count(*) FILTER (spread = 0) AS unchanged,
       CAST(sum(Trading_Volume) AS BIGINT) AS volume, CAST(sum(Trading_money) AS BIGINT) AS value
FROM stored_prices p LEFT JOIN symbol_markets m ON p.stock_id = m.stock_id
GROUP BY p.date, coalesce(m.market, 'default')
"""

MARGIN_PRICE_PANEL_SQL = """
WITH m AS (
  SELECT stock_id, date, max(margin_balance) AS margin_balance, max(short_balance) AS short_balance,
         max(margin_limit) AS margin_limit
  FROM margin_short_rows GROUP BY stock_id, date)
SELECT p.stock_id, p.date, close, Trading_Volume, margin_balance, short_balance,
       margin_balance / nullif(margin_limit, 0) AS margin_use, short_balance / nullif(margin_balance, 0) AS short_margin_ratio
FROM stored_prices p LEFT JOIN m ON m.stock_id = p.stock_id AND m.date = strftime(p.date, '%Y-%m-%d')
"""

FILL_PRICE_GAPS_SQL = f"""
WITH lines AS ({SCHEMA_CAST_SQL}),
usable AS (
  SELECT * FROM lines
  WHERE StockID <> '' AND TradeVolume + TradeValue + "Transaction" + Open + Max + Min + Close + Change IS NOT NULL AND "Date" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY StockID, "Date" ORDER BY file_name DESC, line_no DESC) = 1)
SELECT {BAR_NAMES}, 'stored' AS source FROM stored_prices
UNION ALL
SELECT "Date", StockID, TradeVolume, TradeValue, Open, Max, Min, Close, Change, "Transaction", 'bulk'
FROM usable u WHERE NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.stock_id = u.StockID AND s.date = u."Date")
"""

SPLIT_ADJUSTED_PRICES_SQL = """
WITH usable AS (
  SELECT stock_id, date, close, lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS before
  FROM stored_prices WHERE close > 0 AND isfinite(close)),
splits AS (
  SELECT stock_id, date, greatest(round(before / close), 1) AS n, greatest(round(close / before), 1) AS m
  FROM usable WHERE round(before / close) >= 2 OR round(close / before) >= 2),
factors AS (
  SELECT p.stock_id, p.date, coalesce(product(m), 1) / coalesce(product(n), 1) AS factor
  FROM stored_prices p LEFT JOIN splits s ON s.stock_id = p.stock_id AND s.date > p.date GROUP BY ALL)
SELECT p.stock_id, p.date, factor, open * factor AS open, max * factor AS max, min * factor AS min,
       close * factor AS close, Trading_Volume / factor AS volume
FROM stored_prices p JOIN factors f ON f.stock_id = p.stock_id AND f.date = p.date
"""

_VALUES = "Trading_Volume, Trading_money, open, max, min, close, spread, Trading_turnover"

PRICE_REVISION_HISTORY_SQL = FETCH_VERDICTS + f""",
compared AS (
  SELECT *, row_number() OVER w AS n, lag(row({_VALUES})) OVER w AS before
  FROM typed_bars WINDOW w AS (PARTITION BY stock_id, date ORDER BY fetched_at, request_id, pos)),
versions AS (SELECT * FROM compared WHERE n = 1 OR row({_VALUES}) IS DISTINCT FROM before)
SELECT stock_id, date, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, {_VALUES}
FROM versions WINDOW w AS (PARTITION BY stock_id, date ORDER BY fetched_at, request_id, pos)
"""
