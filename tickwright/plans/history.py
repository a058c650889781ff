"""Jobs over the history of daily bars, for charts, research and repairs of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import bar_history as H
from tickwright.operators import bulk as B
from tickwright.operators.attempts import accepted_bars
from tickwright.plans.fetching import verdicts_of
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per symbol and calendar month, for long-range charts."""
    return H.monthly_bars(read_table(spark, folder, "stored_prices"))


def market_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many symbols rose, fell or stood still per day and market, and how much was traded."""
    return H.market_days(read_table(spark, folder, "stored_prices"), read_table(spark, folder, "symbol_markets"))


def margin_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars beside margin and short balances, to follow leverage per symbol and day."""
    return H.with_margin(read_table(spark, folder, "stored_prices"), read_table(spark, folder, "margin_short_rows"))


def fill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bars, completed from the bulk files; lines that cannot be used are written to a rejects table."""
    lines = read_table(spark, folder, "bulk_price_rows")
    B.violations(lines).write.parquet(f"{job_folder(spark, 'fill_price_gaps')}/rejects")
    return H.fill_gaps(read_table(spark, folder, "stored_prices"), B.cast_lines(lines))


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars adjusted for share splits, so that prices and volumes compare across the whole span."""
    return H.split_adjusted(read_table(spark, folder, "stored_prices"))


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each fetched bar with its span of validity, to read prices as known at a past moment."""
    return H.revisions(accepted_bars(verdicts_of(spark, folder)))
