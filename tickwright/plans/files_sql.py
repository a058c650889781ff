"""SQL (DuckDB dialect) stating the results of the per-symbol export and catalog jobs, used to test them."""

CSV_EXPORT_SQL = """
SELECT stock_id AS file_stock_id, CAST(row_number() OVER (PARTITION BY stock_id ORDER BY date) AS INTEGER) AS line,
       date, stock_id, Trading_Volume, Trading_money, open, max, min, close, spread, Trading_turnover
FROM stored_prices
"""

TABLE_SCAN_SQL = "SELECT * FROM stored_prices"

CREATE_IF_ABSENT_SQL = "SELECT * FROM stored_prices"
