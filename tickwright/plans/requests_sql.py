"""SQL (DuckDB dialect) stating the results of the request planning jobs, used to test them."""

from tickwright.plans.fetching_sql import FETCH_VERDICTS

# Unicode White_Space characters as an RE2 class.
_WS = "[\\t\\n\\x0B\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

REQUEST_FANOUT_SQL = """
SELECT 'DailyStockPrice' AS dataset, m.stock_id AS data_id, w.start_date, w.end_date
FROM symbol_markets m,
     (VALUES (DATE '2024-01-01', DATE '2025-06-30'), (DATE '2025-06-02', DATE '2025-06-30')) w(start_date, end_date)
"""

MARKET_ROUTING_SQL = """
SELECT r.request_id, r.data_id, coalesce(m.market, 'default') AS market
FROM price_requests r LEFT JOIN symbol_markets m ON r.data_id = m.stock_id
"""

URL_TEMPLATE_SQL = """
SELECT request_id,
       'https://api.market-data.example/v4/data?dataset=' || coalesce(url_encode(dataset), '')
       || '&data_id=' || coalesce(url_encode(data_id), '')
       || '&start_date=' || coalesce(url_encode(strftime(start_date, '%Y-%m-%d')), '')
       || '&end_date=' || coalesce(url_encode(strftime(end_date, '%Y-%m-%d')), '') AS url,
       CASE WHEN data_id IS NOT NULL THEN coalesce(dataset, '') || '_' || data_id || '.csv' END AS file_name
FROM price_requests
"""

REQUEST_COALESCE_SQL = """
SELECT dataset, data_id, start_date, end_date, count(*) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       arg_min(request_id, row(requested_at, request_id)) AS first_request_id
FROM price_requests GROUP BY dataset, data_id, start_date, end_date
"""

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, problems FROM (
  SELECT request_id, list_filter([
      CASE WHEN data_id IS NULL OR data_id = '' THEN 'no_symbol' END,
      CASE WHEN regexp_matches(data_id, '^{_WS}|{_WS}$') THEN 'padded_symbol' END,
      CASE WHEN start_date IS NULL THEN 'no_start' END,
      CASE WHEN start_date > end_date THEN 'reversed_window' END], lambda x: x IS NOT NULL) AS problems
  FROM price_requests)
WHERE len(problems) > 0
"""

NEAR_MISS_SYMBOLS_SQL = f"""
WITH c AS (SELECT data_id, count(*) AS requests FROM price_requests WHERE data_id IS NOT NULL GROUP BY data_id),
u AS (SELECT * FROM c WHERE data_id NOT IN (SELECT stock_id FROM symbol_markets))
SELECT u.data_id, m.stock_id AS listed_as, u.requests
FROM u JOIN symbol_markets m ON upper(regexp_replace(u.data_id, '^{_WS}+|{_WS}+$', '', 'g')) = m.stock_id
"""

TOP_REQUESTED_SYMBOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, data_id) AS INTEGER) AS rank, data_id, requests
FROM (SELECT data_id, count(*) AS requests FROM price_requests WHERE data_id IS NOT NULL GROUP BY data_id)
ORDER BY rank LIMIT 10
"""

REFRESH_WINDOW_PLAN_SQL = """
SELECT * FROM (
  SELECT 'DailyStockPrice' AS dataset, m.stock_id AS data_id,
         coalesce(CAST(l.last_date + INTERVAL 1 DAY AS DATE), DATE '2024-01-01') AS start_date,
         DATE '2025-06-30' AS end_date, m.market
  FROM symbol_markets m LEFT JOIN (SELECT stock_id, max(date) AS last_date FROM stored_prices GROUP BY stock_id) l
       ON m.stock_id = l.stock_id)
WHERE start_date <= end_date
"""

_REJECTS = """,
split AS (
  SELECT *, CASE WHEN outcome <> 'answered' THEN outcome WHEN status <> 200 THEN 'status'
                 WHEN NOT accepted THEN 'malformed' END AS reason
  FROM verdicts)
"""

REJECT_REPORT_SQL = FETCH_VERDICTS + _REJECTS + """
SELECT reason, status, count(*) AS requests, count(DISTINCT data_id) AS symbols
FROM split WHERE NOT accepted GROUP BY reason, status
"""

PRICE_REFETCH_PLAN_SQL = FETCH_VERDICTS + """
SELECT dataset, data_id, start_date, end_date,
       count(*) FILTER (WHERE outcome <> 'answered') AS requests,
       max(requested_at) FILTER (WHERE outcome <> 'answered') AS last_requested_at
FROM verdicts GROUP BY dataset, data_id, start_date, end_date
HAVING count(*) FILTER (WHERE outcome <> 'answered') > 0 AND NOT bool_or(outcome = 'answered')
"""

UNSERVED_SYMBOLS_SQL = FETCH_VERDICTS + """
SELECT data_id, count(*) AS requests, count(*) FILTER (WHERE NOT accepted) AS rejected,
       max(requested_at) AS last_requested_at
FROM verdicts WHERE data_id IS NOT NULL GROUP BY data_id
HAVING NOT bool_or(accepted AND len(elems) > 0)
"""

FETCH_WAIT_REPORT_SQL = FETCH_VERDICTS + """,
w AS (
  SELECT coalesce(m.market, 'default') AS market, v.outcome = 'answered' AS answered,
         CAST(floor((epoch_us(v.fetched_at) - epoch_us(v.requested_at)) / 1000) AS BIGINT) AS wait_ms
  FROM verdicts v LEFT JOIN symbol_markets m ON v.data_id = m.stock_id)
SELECT market, count(*) AS requests, count(*) FILTER (WHERE answered) AS answered,
       CAST(sum(wait_ms) FILTER (WHERE answered) AS BIGINT) AS total_wait_ms,
       max(wait_ms) FILTER (WHERE answered) AS max_wait_ms,
       count(*) FILTER (WHERE answered AND wait_ms > 60000) AS over_one_minute
FROM w GROUP BY market
"""
