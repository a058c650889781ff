"""Reports over the keyed price table: counts, coverage, staleness, layouts, late corrections.

Per-symbol statistics are plain aggregations (partial aggregation runs before
the shuffle, so a symbol with a large share of rows costs one row per map
partition).  Trading-day arithmetic uses an index of the table's distinct
days: days are bounded by the calendar, so that index is small whatever the
number of rows or symbols, and it turns "days between two dates" into two
equi-joins instead of a range join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.dates import local_day
from tickwright.operators.requests import route_markets
from tickwright.schemas import API_TO_WAREHOUSE, WAREHOUSE_NAMES


def count_by_symbol(stored: DataFrame) -> DataFrame:
    """Rows per exact symbol."""
    return stored.groupBy("stock_id").agg(F.count(F.lit(1)).alias("cnt"))


def symbol_date_filter(stored: DataFrame, symbols: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Bars of the given exact symbols within [start, end]; both predicates reach the Parquet scan."""
    return stored.where(F.col("stock_id").isin(list(symbols))
                        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def to_warehouse_layout(stored: DataFrame) -> DataFrame:
    """Rename and reorder API-layout bars into the warehouse layout; values unchanged."""
    by_name = {w: a for a, w in API_TO_WAREHOUSE.items()}
    return stored.select(*[F.col(by_name[w]).alias(w) for w in WAREHOUSE_NAMES])


def day_index(stored: DataFrame) -> DataFrame:
    """Distinct table days with their 1-based position (``idx``) in date order."""
    days = stored.select("date").distinct()
    return days.select("date", F.row_number().over(Window.orderBy("date")).alias("idx"))


def symbol_coverage(stored: DataFrame) -> DataFrame:
    """Per symbol: first and last day, rows, and table days missing in between."""
    stats = stored.groupBy("stock_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("_days"))
    idx = day_index(stored)
    first = idx.select(F.col("date").alias("first_date"), F.col("idx").alias("_i0"))
    last = idx.select(F.col("date").alias("last_date"), F.col("idx").alias("_i1"))
    joined = stats.join(first, "first_date").join(last, "last_date")
    missing = (F.col("_i1") - F.col("_i0") + 1 - F.col("_days")).cast("bigint")
    return joined.select("stock_id", "first_date", "last_date", "rows", missing.alias("missing_days"))


def stale_symbols(stored: DataFrame, markets: DataFrame) -> DataFrame:
    """Symbols whose history stops before the table's last day, with the trading days they lag.

    A symbol without rows lags by every table day; that one number is
    counted up front (a count of calendar days, not of rows).
    """
    idx = day_index(stored)
    total = idx.count()
    last = stored.groupBy("stock_id").agg(F.max("date").alias("last_date"))
    symbols = markets.select("stock_id").unionByName(last.select("stock_id")).distinct()
    per = (symbols.join(last, "stock_id", "left")
           .join(idx.select(F.col("date").alias("last_date"), "idx"), "last_date", "left"))
    behind = (F.lit(total) - F.coalesce(F.col("idx"), F.lit(0))).cast("bigint")
    routed = route_markets(per, markets, "stock_id")
    return (routed.select("stock_id", "market", "last_date", behind.alias("days_behind"))
            .where((F.col("days_behind") > 0) | F.col("last_date").isNull()))


def market_row_counts(stored: DataFrame, markets: DataFrame) -> DataFrame:
    """Bars, symbols and date span per market, unlisted symbols in the default market."""
    per_symbol = stored.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    routed = route_markets(per_symbol, markets, "stock_id")
    return routed.groupBy("market").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("_rows").alias("rows"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"))


def late_updates(updates: DataFrame, utc_offset_hours: int = 8) -> DataFrame:
    """Per symbol: distinct corrections, those received on a later local day, and the largest delay."""
    delay = F.datediff(local_day(F.col("received_at"), utc_offset_hours), F.col("date"))
    u = updates.select("stock_id", "seq", delay.alias("delay"))
    return u.groupBy("stock_id").agg(
        F.count_distinct("seq").alias("updates"),
        F.count_distinct(F.when(F.col("delay") >= 1, F.col("seq"))).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"))

