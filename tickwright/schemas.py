"""Declared schemas of the daily bar in its two layouts and of the tables around it."""

from __future__ import annotations

from pyspark.sql import types as T

# Daily bar as the price API sends it (API layout), in its column order.
API_COLUMNS = [
    ("date", T.DateType()),
    ("stock_id", T.StringType()),
    ("Trading_Volume", T.LongType()),
    ("Trading_money", T.LongType()),
    ("open", T.DoubleType()),
    ("max", T.DoubleType()),
    ("min", T.DoubleType()),
    ("close", T.DoubleType()),
    ("spread", T.DoubleType()),
    ("Trading_turnover", T.LongType()),
]
API_NAMES = [n for n, _ in API_COLUMNS]
API_VALUE_NAMES = API_NAMES[2:]
API_KEY = ["stock_id", "date"]
API_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in API_COLUMNS])

# The same bar in the warehouse layout, in its column order.
WAREHOUSE_COLUMNS = [
    ("StockID", T.StringType()),
    ("TradeVolume", T.LongType()),
    ("Transaction", T.LongType()),
    ("TradeValue", T.LongType()),
    ("Open", T.DoubleType()),
    ("Max", T.DoubleType()),
    ("Min", T.DoubleType()),
    ("Close", T.DoubleType()),
    ("Change", T.DoubleType()),
    ("Date", T.DateType()),
]
WAREHOUSE_NAMES = [n for n, _ in WAREHOUSE_COLUMNS]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WAREHOUSE_COLUMNS])

# Warehouse column -> API column of the same meaning.
WAREHOUSE_TO_API = {
    "StockID": "stock_id",
    "TradeVolume": "Trading_Volume",
    "Transaction": "Trading_turnover",
    "TradeValue": "Trading_money",
    "Open": "open",
    "Max": "max",
    "Min": "min",
    "Close": "close",
    "Change": "spread",
    "Date": "date",
}
API_TO_WAREHOUSE = {v: k for k, v in WAREHOUSE_TO_API.items()}

# Keyed (stock_id, date, price) table fed by the price-correction stream.
PRICE_POINT_SCHEMA = T.StructType([
    T.StructField("stock_id", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("price", T.DoubleType(), True),
])

# Margin purchase / short sale snapshot as delivered.
MARGIN_COUNT_NAMES = [
    "margin_buy", "margin_sell", "margin_cash_repay", "margin_prev_balance",
    "margin_balance", "margin_limit", "short_buy", "short_sell", "short_cash_repay",
    "short_prev_balance", "short_balance", "short_limit", "offset_loan_short",
]
MARGIN_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType(), True), T.StructField("stock_id", T.StringType(), True)]
    + [T.StructField(n, T.LongType(), True) for n in MARGIN_COUNT_NAMES]
    + [T.StructField("note", T.StringType(), True)]
)

# One landed fetch attempt of the price API.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("data_id", T.StringType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("data_id", T.StringType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])
