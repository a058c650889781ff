"""SQL (DuckDB dialect) stating the results of the fetch jobs, used to test them.

Each statement states a job's result over the landed tables registered as
views (``price_requests``, ``price_responses``, ``stored_prices``,
``symbol_markets``).  ``FETCH_VERDICTS`` is the shared prefix: the final
answer of every request and whether its body passes the bar rules, checked
with DuckDB's own JSON type functions.
"""

_INT_FIELDS = ["Trading_Volume", "Trading_money", "Trading_turnover"]
_NUM_FIELDS = ["open", "max", "min", "close", "spread"]


def _int_ok(f: str) -> str:
    return (f"(json_type(e, '$.{f}') IS NULL OR json_type(e, '$.{f}') = 'NULL' OR "
            f"(json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT') AND try_cast(e->>'$.{f}' AS BIGINT) IS NOT NULL))")


def _num_ok(f: str) -> str:
    return f"coalesce(json_type(e, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"


_BAR_OK = " AND ".join(
    ["json_type(e, '$.date') = 'VARCHAR'",
     "regexp_full_match(e->>'$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')",
     "try_cast(e->>'$.date' AS DATE) IS NOT NULL",
     "json_type(e, '$.stock_id') = 'VARCHAR'"]
    + [_int_ok(f) for f in _INT_FIELDS] + [_num_ok(f) for f in _NUM_FIELDS]
)

BAR_VALUES = """CAST(e->>'$.date' AS DATE) AS date, e->>'$.stock_id' AS stock_id,
       CAST(e->>'$.Trading_Volume' AS BIGINT) AS Trading_Volume, CAST(e->>'$.Trading_money' AS BIGINT) AS Trading_money,
       CAST(e->>'$.open' AS DOUBLE) AS open, CAST(e->>'$.max' AS DOUBLE) AS max, CAST(e->>'$.min' AS DOUBLE) AS min,
       CAST(e->>'$.close' AS DOUBLE) AS close, CAST(e->>'$.spread' AS DOUBLE) AS spread,
       CAST(e->>'$.Trading_turnover' AS BIGINT) AS Trading_turnover"""

BAR_NAMES = "date, stock_id, Trading_Volume, Trading_money, open, max, min, close, spread, Trading_turnover"

FETCH_VERDICTS = f"""
WITH resp AS (SELECT DISTINCT * FROM price_responses),
flags AS (
  SELECT *, (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) AS retryable,
         coalesce(attempt BETWEEN 1 AND 4 AND NOT (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599), false) AS deciding
  FROM resp),
per_req AS (
  SELECT request_id,
         min(attempt) FILTER (WHERE deciding) AS deciding_attempt,
         count(DISTINCT attempt) FILTER (WHERE attempt BETWEEN 1 AND 4 AND retryable) AS n_retry,
         count(DISTINCT response_id) AS landed,
         max(attempt) AS last_attempt
  FROM flags GROUP BY request_id),
final AS (
  SELECT f.* FROM flags f JOIN per_req p USING (request_id)
  WHERE (p.deciding_attempt IS NOT NULL AND f.deciding AND f.attempt = p.deciding_attempt)
     OR (p.deciding_attempt IS NULL AND f.attempt = p.last_attempt)
  QUALIFY row_number() OVER (PARTITION BY f.request_id ORDER BY f.response_id) = 1),
checked AS (
  SELECT fi.*,
    CASE WHEN json_valid(fi.body) AND json_type(fi.body) = 'OBJECT' AND json_type(fi.body, '$.msg') = 'VARCHAR'
         THEN fi.body->>'$.msg' END AS body_msg,
    CASE WHEN json_valid(fi.body) AND json_type(fi.body) = 'OBJECT' AND json_type(fi.body, '$.data') = 'ARRAY'
         THEN json_extract(fi.body, '$.data[*]') END AS elems
  FROM final fi),
valid AS (
  SELECT *, elems IS NOT NULL AND coalesce(list_bool_and(list_transform(elems, lambda e: coalesce({_BAR_OK}, false))), true) AS body_valid
  FROM checked),
verdicts AS (
  SELECT q.request_id, q.dataset, q.data_id, q.start_date, q.end_date, q.requested_at,
         v.response_id, v.attempt, v.url, v.status, v.error, v.body, v.fetched_at, v.elems, v.body_msg,
         CASE WHEN p.deciding_attempt IS NOT NULL THEN 'answered' WHEN p.n_retry = 4 THEN 'exhausted' ELSE 'missing' END AS outcome,
         coalesce(p.landed, 0) AS landed,
         coalesce(p.deciding_attempt IS NOT NULL AND v.status = 200 AND v.body_valid, false) AS accepted
  FROM price_requests q LEFT JOIN valid v USING (request_id) LEFT JOIN per_req p USING (request_id)),
bars AS (
  SELECT request_id, data_id, fetched_at, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e
  FROM verdicts WHERE accepted),
typed_bars AS (
  SELECT request_id, data_id, fetched_at, pos, {BAR_VALUES} FROM bars)
"""

API_SCAN_SQL = FETCH_VERDICTS + """
SELECT request_id, dataset, data_id, start_date, end_date, url, status, error, body, fetched_at,
       CAST(coalesce(attempt, 0) AS INTEGER) AS attempts
FROM verdicts
"""

FETCH_RETRY_SQL = FETCH_VERDICTS + """
SELECT request_id, outcome,
       CAST(CASE outcome WHEN 'answered' THEN attempt WHEN 'exhausted' THEN 4 ELSE landed END AS INTEGER) AS attempts,
       CASE WHEN outcome <> 'missing' THEN status END AS final_status
FROM verdicts
"""

STATUS_SPLIT_SQL = FETCH_VERDICTS + """
SELECT request_id, accepted,
       CASE WHEN outcome <> 'answered' THEN outcome WHEN status <> 200 THEN 'status' WHEN NOT accepted THEN 'malformed' END AS reason,
       status,
       CASE WHEN NOT accepted THEN coalesce(body_msg, error) END AS msg
FROM verdicts
"""

PAYLOAD_UNNEST_SQL = FETCH_VERDICTS + f"SELECT request_id, pos, {BAR_NAMES} FROM typed_bars"

APPENDED_BARS_SQL = FETCH_VERDICTS + f"SELECT {BAR_NAMES} FROM typed_bars"

LATEST_PER_KEY_SQL = FETCH_VERDICTS + f"""
SELECT {BAR_NAMES}, request_id, pos FROM typed_bars
QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
"""

COUNT_APPENDED_BY_SYMBOL_SQL = FETCH_VERDICTS + """
SELECT stock_id, count(*) AS cnt FROM typed_bars GROUP BY stock_id
"""
