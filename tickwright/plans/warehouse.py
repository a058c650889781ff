"""Bulk CSV jobs: type the lines, check required columns, replace snapshots, load the day-partitioned warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import bulk as B
from tickwright.schemas import WAREHOUSE_NAMES, WAREHOUSE_SCHEMA
from tickwright.sinks.tables import TableSpace
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

DATE_FORMAT = "yyyy-MM-dd"
WAREHOUSE_TABLE = "warehouse_prices"
SNAPSHOT_TABLE = "price_snapshot"
MARGIN_TABLE = "margin_purchase_short_sale"
# Inclusive day range of the bounded warehouse read.
SCAN_START = dt.date(2024, 5, 1)
SCAN_END = dt.date(2024, 5, 31)
# Bounds of a read that wants every day of the warehouse table.
ALL_DAYS = ("0001-01-01", "9999-12-31")


class RefusedLoadError(RuntimeError):
    """Raised by a strict load when some files were refused."""


def parse_date(spark: SparkSession, folder: str, fmt: str = DATE_FORMAT) -> DataFrame:
    """Each bulk line's date text, parsed day (time dropped) and whether it is a real day."""
    return B.parse_dates(read_table(spark, folder, "bulk_price_rows"), fmt)


def schema_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every bulk line with its cells typed by the warehouse schema; nothing dropped."""
    return B.cast_lines(read_table(spark, folder, "bulk_price_rows"), DATE_FORMAT)


def required_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every required-column violation of the bulk lines: empty cells and unparseable values."""
    return B.violations(read_table(spark, folder, "bulk_price_rows"), DATE_FORMAT)


def load_price_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the price snapshot table with every bulk line, typed by the declared schema."""
    space = TableSpace(spark, f"{job_folder(spark, 'load_price_snapshot')}/tables")
    typed = B.cast_lines(read_table(spark, folder, "bulk_price_rows"), DATE_FORMAT).select(*WAREHOUSE_NAMES)
    space.replace(SNAPSHOT_TABLE, typed, WAREHOUSE_SCHEMA)
    return space.read(SNAPSHOT_TABLE)


def load_margin_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the margin purchase / short sale table with the delivered snapshot, whatever its columns."""
    space = TableSpace(spark, f"{job_folder(spark, 'load_margin_snapshot')}/tables")
    space.replace(MARGIN_TABLE, read_table(spark, folder, "margin_short_rows"))
    return space.read(MARGIN_TABLE)


def load_warehouse_lines(space: TableSpace, lines: DataFrame, report_path: str, table: str = WAREHOUSE_TABLE,
                         strict: bool = False) -> DataFrame:
    """Create the day-partitioned table if absent and load every file that has no violation.

    Each file is all-or-nothing: refused files are written with their
    violations to ``report_path`` and returned; accepted lines are appended
    in one write.  With ``strict`` any refusal raises after the report is written.
    """
    space.create_if_absent(table, WAREHOUSE_SCHEMA, partition_by=["Date"], must_bound=True)
    bad = B.violations(lines, DATE_FORMAT, text_may_be_empty=True)
    bad.write.mode("overwrite").parquet(report_path)
    report = space.spark.read.parquet(report_path)
    refused = report.select("file_name").distinct()
    accepted = B.cast_lines(lines.join(refused, "file_name", "left_anti"), DATE_FORMAT)
    space.write_balanced(table, accepted, "Date", "StockID")
    if strict and report.limit(1).count():
        raise RefusedLoadError(f"refused files are listed in {report_path}")
    return report


def _loaded_warehouse(spark: SparkSession, folder: str, job: str) -> TableSpace:
    out = job_folder(spark, job)
    space = TableSpace(spark, f"{out}/tables")
    load_warehouse_lines(space, read_table(spark, folder, "bulk_price_rows"), f"{out}/refused")
    return space


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load each bulk file all-or-nothing into the day-partitioned warehouse table; return the table."""
    space = _loaded_warehouse(spark, folder, "load_warehouse")
    return space.read(WAREHOUSE_TABLE, *ALL_DAYS)


def partition_filter_scan(spark: SparkSession, folder: str, start: dt.date = SCAN_START,
                          end: dt.date = SCAN_END) -> DataFrame:
    """Read the loaded warehouse table within mandatory day bounds (partition-pruned)."""
    space = _loaded_warehouse(spark, folder, "partition_filter_scan")
    return space.read(WAREHOUSE_TABLE, start, end)


def warehouse_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and symbols per day partition of the loaded warehouse table."""
    space = _loaded_warehouse(spark, folder, "warehouse_day_counts")
    return space.read(WAREHOUSE_TABLE, *ALL_DAYS).groupBy("Date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("StockID").alias("symbols"))


def price_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk lines that disagree with the stored bar of the same symbol and day."""
    return B.reconcile(read_table(spark, folder, "bulk_price_rows"), read_table(spark, folder, "stored_prices"),
                       DATE_FORMAT)


def warehouse_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per bulk file: lines, violating lines, violations, and whether the all-or-nothing load accepts it."""
    lines = read_table(spark, folder, "bulk_price_rows")
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    bad = B.violations(lines, DATE_FORMAT, text_may_be_empty=True).groupBy("file_name").agg(
        F.count_distinct("line_no").alias("bad_lines"), F.count(F.lit(1)).alias("violations"))
    z = F.lit(0).cast("bigint")
    joined = per_file.join(bad, "file_name", "left")
    return joined.select("file_name", "lines", F.coalesce("bad_lines", z).alias("bad_lines"),
                         F.coalesce("violations", z).alias("violations"),
                         F.col("bad_lines").isNull().alias("accepted"))


def margin_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(date, stock_id) pairs the margin snapshot delivers more than once, with how many distinct versions.

    The snapshot load keeps every delivered row; this shows where that keeps
    repeats (one version) or conflicting rows (several versions).
    """
    rows = read_table(spark, folder, "margin_short_rows")
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("date", "stock_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per.where(F.col("copies") > 1)
