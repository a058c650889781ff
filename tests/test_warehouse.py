"""All-or-nothing warehouse loads on made-up bulk lines."""

import pytest
from pyspark.sql import functions as F

from tickwright.plans.warehouse import ALL_DAYS, RefusedLoadError, WAREHOUSE_TABLE, load_warehouse_lines
from tickwright.sinks.tables import TableSpace

COLS = ("file_name string, line_no long, StockID string, TradeVolume string, Transaction string, "
        "TradeValue string, Open string, Max string, Min string, Close string, Change string, Date string")


def line(f, n, sym="0066", date="2024-05-02", vol="100", close="40.2"):
    return (f, n, sym, vol, "3", "4000", "40.0", "41.0", "39.5", close, "-0.35", date)


def test_one_bad_line_refuses_its_whole_file(spark, scratch):
    # Made-up files: good.csv is clean (a repeated line and a time of day included); bad.csv has one bad date.
    rows = [line("good.csv", 2), line("good.csv", 3), line("good.csv", 3, date="2024-05-03 00:00:00"),
            line("bad.csv", 2, sym="00123F"), line("bad.csv", 3, date="2024-02-30")]
    lines = spark.createDataFrame(rows, COLS)
    space = TableSpace(spark, f"{scratch}/tables")
    report = load_warehouse_lines(space, lines, f"{scratch}/refused")
    assert [(r.file_name, r.line_no, r.column_name, r.problem) for r in report.collect()] == [
        ("bad.csv", 3, "Date", "bad_value")]
    table = space.read(WAREHOUSE_TABLE, *ALL_DAYS)
    got = sorted((r.StockID, str(r.Date), r.TradeVolume, r.Close) for r in table.collect())
    assert got == [("0066", "2024-05-02", 100, 40.2), ("0066", "2024-05-02", 100, 40.2),
                   ("0066", "2024-05-03", 100, 40.2)]
    assert space.partition_columns(WAREHOUSE_TABLE) == ["Date"]


def test_strict_load_raises_after_reporting(spark, scratch):
    lines = spark.createDataFrame([line("x.csv", 2, vol="1.5")], COLS)
    space = TableSpace(spark, f"{scratch}/tables")
    with pytest.raises(RefusedLoadError):
        load_warehouse_lines(space, lines, f"{scratch}/refused", strict=True)
    assert spark.read.parquet(f"{scratch}/refused").where(F.col("column_name") == "TradeVolume").count() == 1
    assert space.read(WAREHOUSE_TABLE, *ALL_DAYS).count() == 0
