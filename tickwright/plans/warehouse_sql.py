"""SQL (DuckDB dialect) stating the results of the bulk CSV and warehouse jobs, used to test them."""


def _long(c: str) -> str:
    return f"CASE WHEN regexp_full_match(\"{c}\", '-?[0-9]+') THEN try_cast(\"{c}\" AS BIGINT) END"


def _double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(\"{c}\", '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN try_cast(\"{c}\" AS DOUBLE) END")


def _day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(\"{c}\", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"AND (length(\"{c}\") = 10 OR try_strptime(\"{c}\", '%Y-%m-%d %H:%M:%S') IS NOT NULL) "
            f"THEN try_cast(substr(\"{c}\", 1, 10) AS DATE) END")


_INTS = ["TradeVolume", "Transaction", "TradeValue"]
_DOUBLES = ["Open", "Max", "Min", "Close", "Change"]
_TYPED = ", ".join(["StockID"] + [f"{_long(c)} AS \"{c}\"" for c in _INTS]
                   + [f"{_double(c)} AS \"{c}\"" for c in _DOUBLES] + [f"{_day('Date')} AS \"Date\""])
_COLS = 'StockID, TradeVolume, "Transaction", TradeValue, Open, Max, Min, Close, Change, "Date"'

SCHEMA_CAST_SQL = f"SELECT file_name, line_no, {_TYPED} FROM bulk_price_rows"

PARSE_DATE_SQL = f"""
SELECT file_name, line_no, raw, date, date IS NOT NULL AS ok
FROM (SELECT file_name, line_no, "Date" AS raw, {_day('Date')} AS date FROM bulk_price_rows)
"""

LOAD_PRICE_SNAPSHOT_SQL = f"SELECT {_TYPED} FROM bulk_price_rows"

LOAD_MARGIN_SNAPSHOT_SQL = "SELECT * FROM margin_short_rows"


def _problem(c: str, text_may_be_empty: bool = False) -> str:
    typed = {**{k: _long(k) for k in _INTS}, **{k: _double(k) for k in _DOUBLES}, "Date": _day("Date")}
    bad = f"({typed[c]}) IS NULL" if c in typed else "false"
    empty = f"\"{c}\" IS NULL" if (text_may_be_empty and c == "StockID") else f"\"{c}\" IS NULL OR \"{c}\" = ''"
    return (f"SELECT file_name, line_no, '{c}' AS column_name, "
            f"CASE WHEN {empty} THEN 'empty' WHEN {bad} THEN 'bad_value' END AS problem "
            f"FROM bulk_price_rows")


_COLUMNS = ["StockID"] + _INTS + _DOUBLES + ["Date"]
_VIOLATIONS = " UNION ALL ".join(_problem(c) for c in _COLUMNS)
_LOAD_VIOLATIONS = " UNION ALL ".join(_problem(c, text_may_be_empty=True) for c in _COLUMNS)

REQUIRED_CHECK_SQL = f"SELECT * FROM ({_VIOLATIONS}) WHERE problem IS NOT NULL"

_LOADED = f"""
WITH v AS (SELECT * FROM ({_LOAD_VIOLATIONS}) WHERE problem IS NOT NULL),
loaded AS (SELECT {_TYPED} FROM bulk_price_rows WHERE file_name NOT IN (SELECT file_name FROM v))
"""

LOAD_WAREHOUSE_SQL = _LOADED + f"SELECT {_COLS} FROM loaded"

PARTITION_FILTER_SCAN_SQL = _LOADED + f"""
SELECT {_COLS} FROM loaded WHERE "Date" BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
"""

WAREHOUSE_DAY_COUNTS_SQL = _LOADED + """
SELECT "Date", count(*) AS rows, count(DISTINCT StockID) AS symbols FROM loaded GROUP BY "Date"
"""

_PAIRS = [("Trading_Volume", "TradeVolume"), ("Trading_money", "TradeValue"), ("open", "Open"), ("max", "Max"),
          ("min", "Min"), ("close", "Close"), ("spread", "Change"), ("Trading_turnover", "Transaction")]
_CHANGED = ", ".join(f"CASE WHEN b.\"{w}\" IS DISTINCT FROM s.\"{a}\" THEN '{a}' END" for a, w in _PAIRS)

PRICE_RECONCILE_SQL = f"""
WITH b AS (SELECT file_name, line_no, {_TYPED} FROM bulk_price_rows)
SELECT * FROM (
  SELECT b.file_name, b.line_no, s.stock_id, s.date, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
  FROM b JOIN stored_prices s ON b.StockID = s.stock_id AND b."Date" = s.date)
WHERE len(changed) > 0
"""

WAREHOUSE_LOAD_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({_LOAD_VIOLATIONS}) WHERE problem IS NOT NULL),
f AS (SELECT file_name, count(*) AS lines FROM bulk_price_rows GROUP BY file_name),
b AS (SELECT file_name, count(DISTINCT line_no) AS bad_lines, count(*) AS violations FROM v GROUP BY file_name)
SELECT f.file_name, f.lines, coalesce(b.bad_lines, 0) AS bad_lines, coalesce(b.violations, 0) AS violations,
       b.bad_lines IS NULL AS accepted
FROM f LEFT JOIN b ON f.file_name = b.file_name
"""

MARGIN_DUPLICATE_ROWS_SQL = """
SELECT date, stock_id, count(*) AS copies, count(DISTINCT m) AS variants
FROM (SELECT date, stock_id, m FROM margin_short_rows m)
GROUP BY date, stock_id HAVING count(*) > 1
"""
