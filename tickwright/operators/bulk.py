"""Bulk price CSV lines: strict typing, required-column checks and file-level refusal.

Cells arrive as text.  Each column has one strict rule (64-bit integer,
decimal number, or a real ``yyyy-MM-dd`` day with an optional time), applied
without trimming.  A warehouse load is all-or-nothing per file: a file with
any violating line is refused whole, found with one aggregation over the
violations rather than by collecting anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.text import parse_day, parse_double, parse_long
from tickwright.schemas import API_TO_WAREHOUSE, API_VALUE_NAMES, WAREHOUSE_NAMES

INTEGER_COLUMNS = ["TradeVolume", "Transaction", "TradeValue"]
DOUBLE_COLUMNS = ["Open", "Max", "Min", "Close", "Change"]
LINE_KEY = ["file_name", "line_no"]


def cast_cell(name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """The typed value of warehouse column ``name`` from its text cell, null when it does not parse."""
    c = F.col(name)
    if name in INTEGER_COLUMNS:
        return parse_long(c).alias(name)
    if name in DOUBLE_COLUMNS:
        return parse_double(c).alias(name)
    if name == "Date":
        return parse_day(c, fmt).alias(name)
    return c.alias(name)


def cast_lines(lines: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Every line with its cells coerced to the warehouse types, by column name."""
    return lines.select(*LINE_KEY, *[cast_cell(n, fmt) for n in WAREHOUSE_NAMES])


def parse_dates(lines: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Raw date text of each line, its parsed day, and whether it parsed."""
    day = parse_day(F.col("Date"), fmt)
    return lines.select(*LINE_KEY, F.col("Date").alias("raw"), day.alias("date"),
                        day.isNotNull().alias("ok"))


def violations(lines: DataFrame, fmt: str = "yyyy-MM-dd", text_may_be_empty: bool = False) -> DataFrame:
    """One row per (line, column) whose cell is empty or does not parse.

    With ``text_may_be_empty`` (the load rule) empty text in ``StockID`` is a
    value; only a null cell is missing.
    """
    checks = []
    for n in WAREHOUSE_NAMES:
        raw = F.col(n)
        empty = raw.isNull() if (text_may_be_empty and n == "StockID") else raw.isNull() | (raw == "")
        bad = F.lit(False) if n == "StockID" else cast_cell(n, fmt).isNull()
        problem = F.when(empty, F.lit("empty")).when(bad, F.lit("bad_value"))
        checks.append(F.struct(F.lit(n).alias("column_name"), problem.alias("problem")))
    exploded = lines.select(*LINE_KEY, F.explode(F.array(*checks)).alias("v"))
    return exploded.where(F.col("v.problem").isNotNull()).select(*LINE_KEY, "v.column_name", "v.problem")


def refused_files(lines: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Files with at least one violation, with their violation and line counts."""
    v = violations(lines, fmt, text_may_be_empty=True)
    return v.groupBy("file_name").agg(F.count(F.lit(1)).alias("violations"),
                                      F.count_distinct("line_no").alias("bad_lines"))


def accepted_lines(lines: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Typed lines of the files that have no violation at all."""
    bad = refused_files(lines, fmt).select("file_name")
    return cast_lines(lines.join(bad, "file_name", "left_anti"), fmt)


def reconcile(lines: DataFrame, stored: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Bulk lines that match a stored bar by symbol and day but disagree in some value.

    ``changed`` names the differing columns in API layout order; null
    against a value differs, null against null does not.
    """
    typed = cast_lines(lines, fmt)
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns])
    joined = typed.join(s, (typed["StockID"] == s["_s_stock_id"]) & (typed["Date"] == s["_s_date"]), "inner")
    diffs = [F.when(~F.col(API_TO_WAREHOUSE[a]).eqNullSafe(F.col(f"_s_{a}")), F.lit(a)) for a in API_VALUE_NAMES]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (joined.select("file_name", "line_no", F.col("StockID").alias("stock_id"), F.col("Date").alias("date"),
                          changed.alias("changed"))
            .where(F.size("changed") > 0))
