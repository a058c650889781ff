"""Views over the history of daily bars: months, market days, margin balances, gaps, splits and revisions.

A symbol has one stored bar a day, so windows over one symbol's stored bars are bounded by the calendar.
Fetched bars are not: one symbol and day may be fetched any number of times, so ``revisions`` first drops
unchanged bars within short spans of fetch time and only then looks at the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.merge import latest_per_key
from tickwright.operators.requests import route_markets
from tickwright.schemas import API_KEY, API_NAMES, API_VALUE_NAMES, WAREHOUSE_TO_API

MARGIN_FIGURES = ["margin_balance", "short_balance", "margin_limit"]


def _number(name: str) -> Column:
    """A double column with NaN as null."""
    return F.when(~F.isnan(name), F.col(name))


def monthly_bars(stored: DataFrame) -> DataFrame:
    """One bar per symbol and calendar month; null and NaN prices count for nothing."""
    first, last = _number("open"), _number("close")
    return stored.groupBy("stock_id", F.trunc("date", "month").alias("month")).agg(
        F.min_by(first, F.when(first.isNotNull(), F.struct("date", "open"))).alias("open"),
        F.max(_number("max")).alias("max"), F.min(_number("min")).alias("min"),
        F.max_by(last, F.when(last.isNotNull(), F.struct("date", "close"))).alias("close"),
        *(F.sum(c).alias(c) for c in ("Trading_Volume", "Trading_money", "Trading_turnover")),
        F.count(F.lit(1)).alias("days"))


def market_days(stored: DataFrame, markets: DataFrame) -> DataFrame:
    """Per day and market: symbols traded, how many rose, fell or stood still, and the volume and value traded."""
    spread = _number("spread")
    return route_markets(stored, markets, "stock_id").groupBy("date", "market").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(spread > 0).alias("advancing"),
        F.count_if(spread < 0).alias("declining"), F.count_if(spread == 0).alias("unchanged"),
        F.sum("Trading_Volume").alias("volume"), F.sum("Trading_money").alias("value"))


def with_margin(stored: DataFrame, margin: DataFrame) -> DataFrame:
    """Each stored bar with the day's margin and short balances; repeated snapshot rows count once, at their largest."""
    figures = margin.groupBy("stock_id", F.col("date").alias("_day")).agg(*(F.max(c).alias(c) for c in MARGIN_FIGURES))
    bars = stored.select("stock_id", "date", "close", "Trading_Volume", F.date_format("date", "yyyy-MM-dd").alias("_day"))
    return bars.join(figures, ["stock_id", "_day"], "left").select(
        "stock_id", "date", "close", "Trading_Volume", "margin_balance", "short_balance",
        F.try_divide("margin_balance", "margin_limit").alias("margin_use"),
        F.try_divide("short_balance", "margin_balance").alias("short_margin_ratio"))


def fill_gaps(stored: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """All stored bars, plus a bar from the last usable bulk line of each symbol and day that they lack.

    ``typed_lines`` holds bulk lines with typed cells; a line with a null cell or an empty symbol is not usable.
    ``source`` tells stored bars from bulk ones.
    """
    usable = typed_lines.dropna("any").where(F.col("StockID") != "").select(
        "file_name", "line_no", *(F.col(w).alias(a) for w, a in WAREHOUSE_TO_API.items()))
    new = latest_per_key(usable, API_KEY, ["file_name", "line_no"]).join(stored.select(*API_KEY), API_KEY, "left_anti")
    return stored.select(*API_NAMES, F.lit("stored").alias("source")).union(
        new.select(*API_NAMES, F.lit("bulk").alias("source")))


def split_adjusted(stored: DataFrame) -> DataFrame:
    """Every stored bar in terms of its symbol's last share count.

    A close that is a whole fraction (1/n, rounded, n >= 2) of the close before it marks a split into n, a whole
    multiple a reverse split.  Bars before it are scaled; closes that are null, zero, negative or not finite are skipped.
    """
    close = F.col("close")
    usable = F.when((close > 0) & (close < float("inf")), close)
    by_day = Window.partitionBy("stock_id").orderBy("date")
    before = F.last(usable, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    split, merged = F.round(F.col("_before") / F.col("_close")), F.round(F.col("_close") / F.col("_before"))
    ratios = (stored.withColumn("_close", usable).withColumn("_before", before)
              .withColumn("_split", F.when(split >= 2, split).otherwise(1.0))
              .withColumn("_merged", F.when(merged >= 2, merged).otherwise(1.0)))
    later = Window.partitionBy("stock_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    one = F.lit(1.0)
    factor = F.coalesce(F.product("_merged").over(later), one) / F.coalesce(F.product("_split").over(later), one)
    return ratios.withColumn("factor", factor).select(
        "stock_id", "date", "factor", *((F.col(c) * F.col("factor")).alias(c) for c in ("open", "max", "min", "close")),
        (F.col("Trading_Volume") / F.col("factor")).alias("volume"))


def revisions(bars: DataFrame) -> DataFrame:
    """Every version of each symbol's day, with the span of fetch time in which it was the latest known.

    ``bars`` are accepted bars with ``fetched_at``, ``request_id`` and ``pos``, which order them.  A bar equal to
    the one before it is no new version, so dropping such bars hour by hour leaves little of a key fetched often.
    """
    order = ["fetched_at", "request_id", "pos"]
    hour = F.date_trunc("hour", "fetched_at")
    rows = bars.select(*API_KEY, *order, F.struct(*API_VALUE_NAMES).alias("_values"))

    def changed(df: DataFrame, *within: Column | str) -> DataFrame:
        before = F.lag("_values").over(Window.partitionBy(*API_KEY, *within).orderBy(*order))
        return df.withColumn("_same", F.col("_values").eqNullSafe(before)).where(~F.col("_same")).drop("_same")

    versions = Window.partitionBy(*API_KEY).orderBy(*order)
    return changed(changed(rows, hour)).select(
        *API_KEY, F.row_number().over(versions).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(versions).alias("valid_to"), "_values.*")
