"""Reports over the stored price table and the correction feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import stored as S
from tickwright.sources.tables import read_table

# Symbols and inclusive day range of the stored-bar lookup.
FILTER_SYMBOLS = ("0066", "0007L", "1001")
FILTER_START = dt.date(2024, 3, 1)
FILTER_END = dt.date(2024, 6, 28)
EXCHANGE_UTC_OFFSET_HOURS = 8


def count_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per symbol, to verify a load."""
    return S.count_by_symbol(read_table(spark, folder, "stored_prices"))


def symbol_date_filter(spark: SparkSession, folder: str, symbols=FILTER_SYMBOLS, start: dt.date = FILTER_START,
                       end: dt.date = FILTER_END) -> DataFrame:
    """Stored bars of chosen symbols within an inclusive date range."""
    return S.symbol_date_filter(read_table(spark, folder, "stored_prices"), symbols, start, end)


def layout_convert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table in the warehouse layout."""
    return S.to_warehouse_layout(read_table(spark, folder, "stored_prices"))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's stored span, rows and missing trading days."""
    return S.symbol_coverage(read_table(spark, folder, "stored_prices"))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose history stops before the table's last day."""
    return S.stale_symbols(read_table(spark, folder, "stored_prices"), read_table(spark, folder, "symbol_markets"))


def market_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars and symbols per market."""
    return S.market_row_counts(read_table(spark, folder, "stored_prices"), read_table(spark, folder, "symbol_markets"))


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late price corrections per symbol, by the exchange's local day."""
    return S.late_updates(read_table(spark, folder, "quote_updates"), EXCHANGE_UTC_OFFSET_HOURS)
