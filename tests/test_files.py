"""CSV and JSON round trips, per-key export, bounded reads and table creation."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tickwright.schemas import API_NAMES, API_SCHEMA, MARGIN_SCHEMA, WAREHOUSE_SCHEMA
from tickwright.sinks.csv_export import BOM, export_by_key, read_export
from tickwright.sinks.tables import TableSpace, UnboundedReadError, bounded_scan
from tickwright.sources.csv_files import read_csv, write_csv
from tickwright.sources.json_records import read_json_records, write_json_records

# Made-up bars: symbols with leading zeros and letter suffixes, amounts above 2^31.
BARS = [
    ("2025-01-03", "0050", 100, 13617537740, 188.6, 189.0, 187.5, 188.65, -0.35, 12),
    ("2025-01-02", "0050", 90, 5, 187.0, 190.0, 186.0, 189.0, 1.0, 10),
    ("2025-01-02", "00679D", 7, 11045684375, 30.61, 31.0, 30.0, 30.610000610351562, None, 3),
    ("2025-01-02", "0007L", 1, 2, 12345678.9, 1.0, 1.0, 1.0, 0.0, 1),
]


def bars_df(spark):
    df = spark.createDataFrame(BARS, "d string, stock_id string, v long, m long, o double, h double, l double, "
                                     "c double, s double, t long")
    return df.select(F.to_date("d").alias("date"), "stock_id", F.col("v").alias("Trading_Volume"),
                     F.col("m").alias("Trading_money"), F.col("o").alias("open"), F.col("h").alias("max"),
                     F.col("l").alias("min"), F.col("c").alias("close"), F.col("s").alias("spread"),
                     F.col("t").alias("Trading_turnover"))


def test_export_one_file_per_symbol_with_bom_header_and_date_order(spark, scratch):
    bars = bars_df(spark)
    keys = bars.select("stock_id").union(spark.createDataFrame([("9999",)], "stock_id string"))
    export_by_key(bars, keys, "stock_id", ["date"], API_NAMES, f"{scratch}/out")
    files = glob.glob(f"{scratch}/out/file_key=0050/*.txt")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == BOM + ",".join(API_NAMES)
    assert [line.split(",")[0] for line in text[1:]] == ["2025-01-02", "2025-01-03"]
    empty = glob.glob(f"{scratch}/out/file_key=9999/*.txt")
    assert len(empty) == 1 and open(empty[0], encoding="utf-8").read().splitlines() == [BOM + ",".join(API_NAMES)]
    back = read_export(spark, f"{scratch}/out", API_SCHEMA, "sym")
    got = sorted((r.sym, r.line, r.stock_id, r.close, r.Trading_money) for r in back.collect())
    assert ("00679D", 1, "00679D", 30.610000610351562, 11045684375) in got
    assert ("0050", 2, "0050", 188.65, 13617537740) in got and len(got) == 4


def test_export_replaces_only_written_symbols(spark, scratch):
    bars = bars_df(spark)
    export_by_key(bars, bars.select("stock_id"), "stock_id", ["date"], API_NAMES, f"{scratch}/out")
    one = bars.where(F.col("stock_id") == "0050").limit(1)
    export_by_key(one, one.select("stock_id"), "stock_id", ["date"], API_NAMES, f"{scratch}/out")
    back = read_export(spark, f"{scratch}/out", API_SCHEMA, "sym")
    counts = {r.sym: r["count"] for r in back.groupBy("sym").count().collect()}
    assert counts == {"0050": 1, "00679D": 1, "0007L": 1}


def test_csv_round_trip_keeps_text_empty_and_null(spark, scratch):
    # Made-up margin rows: notes with commas, quotes, new lines, Chinese text, empty text and nulls.
    rows = [("2024-01-02", "0066", *range(13), ""), ("2024-01-02", "0066", *range(13), ""),
            ("2024-01-03", "00123F", *([None] * 13), None),
            ("2024-01-04", "0007L", *range(13), '處置股票,\n每五分鐘 "撮合"'), ("2024-01-05", " 01", *range(13), "  x  ")]
    df = spark.createDataFrame(rows, MARGIN_SCHEMA)
    write_csv(df.repartition(3), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", MARGIN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_json_records_round_trip(spark, scratch):
    df = bars_df(spark)
    write_json_records(df, f"{scratch}/json", 2)
    back = read_json_records(spark, f"{scratch}/json", API_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_bounded_scan_refuses_unbounded_and_prunes(spark, scratch):
    space = TableSpace(spark, f"{scratch}/tables")
    space.create_if_absent("w", WAREHOUSE_SCHEMA, partition_by=["Date"])
    rows = spark.createDataFrame([("0066", 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 0.0, d) for d in ["2024-05-01", "2024-06-03"]],
                                 "StockID string, a long, b long, c long, o double, h double, l double, cl double, "
                                 "ch double, d string")
    typed = rows.select(*[F.col(c).alias(n) for c, n in zip(rows.columns[:-1], WAREHOUSE_SCHEMA.names[:-1])],
                        F.to_date("d").alias("Date"))
    space.append("w", typed)
    with pytest.raises(UnboundedReadError):
        bounded_scan(space.read("w"), "Date")
    scan = bounded_scan(space.read("w"), "Date", "2024-05-01", "2024-05-31")
    assert [r.StockID for r in scan.collect()] == ["0066"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-05" in plan


def test_create_if_absent_keeps_rows_and_raises_real_errors(spark, scratch):
    space = TableSpace(spark, f"{scratch}/tables")
    space.replace("t", bars_df(spark), API_SCHEMA)
    assert not space.create_if_absent("t", API_SCHEMA)
    assert space.read("t").count() == 4
    assert space.create_if_absent("fresh", API_SCHEMA)
    assert space.read("fresh").count() == 0 and space.read("fresh").columns == API_NAMES
    from pyspark.errors import PySparkException
    with pytest.raises(PySparkException):
        space.create_if_absent("bad", API_SCHEMA, partition_by=["no_such_column"])


def test_replace_drops_old_columns(spark, scratch):
    space = TableSpace(spark, f"{scratch}/tables")
    space.replace("snap", spark.createDataFrame([(1, "a")], "x long, y string"))
    space.replace("snap", spark.createDataFrame([("b",)], "z string"))
    assert space.read("snap").columns == ["z"] and space.read("snap").count() == 1
    assert os.path.isdir(space.location("snap").replace("file:", ""))


def test_replacement_may_read_the_old_table_and_fail_without_loss(spark, scratch):
    space = TableSpace(spark, f"{scratch}/replaced")
    space.replace("t", spark.range(4))
    space.replace("t", space.read("t").where("id > 0"))
    assert space.read("t").count() == 3
    with pytest.raises(Exception, match="stopped on purpose"):
        space.replace("t", spark.range(4).selectExpr("if(id = 3, raise_error('stopped on purpose'), id) AS id"))
    assert space.read("t").count() == 3


def test_a_table_may_demand_bounds_on_every_read(spark, scratch):
    space = TableSpace(spark, f"{scratch}/bounded")
    space.create_if_absent("w", WAREHOUSE_SCHEMA, partition_by=["Date"], must_bound=True)
    with pytest.raises(UnboundedReadError):
        space.read("w")
    assert space.read("w", start=dt.date(2024, 5, 1)).count() == 0
