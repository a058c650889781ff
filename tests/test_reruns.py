"""Loads into lasting tables, stopped fills, single-shuffle fetch resolution and strict readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwright.functions.text import parse_day, parse_double, parse_long
from tickwright.operators.attempts import resolve_fetches
from tickwright.operators.stored import stale_symbols
from tickwright.plans.ingest import PRICE_TABLE, REJECTS_TABLE, ingest_all_markets, ingest_prices_append, ingest_prices_upsert
from tickwright.schemas import API_SCHEMA
from tickwright.sinks.tables import TableSpace
from tickwright.sources.csv_files import read_csv
from tickwright.sources.remote import read_remote_csv
from tickwright.sources.tables import read_table
from tickwright.streaming.refresh import write_batch_partition


def test_second_append_adds_to_the_table_of_the_first(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    own = [ingest_prices_append(spark, folder, out=scratch).count() for _ in range(2)]
    assert own[0] == own[1] > 0
    assert TableSpace(spark, f"{scratch}/tables").read(PRICE_TABLE).count() == 2 * own[0]


def test_markets_load_into_one_price_table(spark, data_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = ingest_all_markets(spark, f"{data_dir}/sf0.001")
    made = [d.name for d in spark.catalog.listDatabases() if d.name not in before]
    assert len(made) == 1 and spark.catalog.tableExists(f"{made[0]}.{REJECTS_TABLE}")
    assert spark.table(f"{made[0]}.{PRICE_TABLE}").count() == rows.count() > 0


def test_second_upsert_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = {tuple(r) for r in ingest_prices_upsert(spark, folder, out=scratch).collect()}
    assert {tuple(r) for r in ingest_prices_upsert(spark, folder, out=scratch).collect()} == first


def test_stopped_fill_is_repeated(spark, scratch):
    space = TableSpace(spark, scratch)
    rows = spark.createDataFrame([(dt.date(2024, 1, 2), "0066")], "date date, stock_id string")
    failing = rows.withColumn("stock_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        space.create_filled("kept", failing, rows.schema, ["date"])
    assert not space.exists("kept")
    assert space.create_filled("kept", rows, rows.schema, ["date"])
    assert not space.create_filled("kept", rows, rows.schema, ["date"])
    assert space.read("kept").count() == 1


def test_replayed_batch_without_rows_clears_its_partition(spark, scratch):
    rows = spark.range(3)
    write_batch_partition(rows, f"{scratch}/log", 0)
    write_batch_partition(rows.limit(0), f"{scratch}/log", 0)
    assert spark.read.parquet(f"{scratch}/log").count() == 0


def test_bodies_are_shuffled_once(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = f"{data_dir}/sf0.001"
        df = resolve_fetches(read_table(spark, folder, "price_requests"), read_table(spark, folder, "price_responses"), parse=False)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(request_id") <= 3
    assert "parse_json" not in plan


def test_cells_keep_their_line_breaks(spark):
    row = spark.createDataFrame([("123\n", "1.5\n", "2024-01-02\n", "02/01/2024", "2/1/2024")], "a string, b string, c string, d string, e string")
    got = row.select(parse_long(F.col("a")), parse_double(F.col("b")), parse_day(F.col("c")),
                     parse_day(F.col("d"), "dd/MM/yyyy"), parse_day(F.col("e"), "dd/MM/yyyy")).first()
    assert tuple(got) == (None, None, None, dt.date(2024, 1, 2), None)


def test_header_in_another_order_fails(spark, scratch):
    with open(f"{scratch}/prices.csv", "w") as f:
        f.write("max,open\n2.0,1.0\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/prices.csv", "open double, max double").collect()


def test_only_files_just_staged_are_read(spark, scratch):
    for i in range(2):
        with open(f"{scratch}/{i}.csv", "w") as f:
            f.write(f"n\n{i}\n")
    urls = spark.createDataFrame([(i, f"file://{scratch}/{i}.csv") for i in range(2)], "idx long, url string")
    assert read_remote_csv(spark, urls, "n int", f"{scratch}/staged").count() == 2
    assert [r.n for r in read_remote_csv(spark, urls.where("idx = 0"), "n int", f"{scratch}/staged").collect()] == [0]


def test_listed_symbols_are_stale_where_nothing_is_stored(spark):
    markets = spark.createDataFrame([("twse", "0066")], "market string, stock_id string")
    got = stale_symbols(spark.createDataFrame([], API_SCHEMA), markets).collect()
    assert [(r.stock_id, r.last_date, r.days_behind) for r in got] == [("0066", None, 0)]


def test_rejects_by_market_add_up(spark, data_dir):
    from tickwright.plans.fetching import verdicts_of
    from tickwright.plans.requests import rejects_by_market

    folder = f"{data_dir}/sf0.001"
    markets = {r.stock_id: r.market for r in read_table(spark, folder, "symbol_markets").collect()}
    rejected, total = {}, {}
    for r in verdicts_of(spark, folder).select("data_id", "reason").collect():
        market = markets.get(r.data_id, "default")
        total[market] = total.get(market, 0) + 1
        if r.reason:
            rejected[market, r.reason] = rejected.get((market, r.reason), 0) + 1
    got = {(r.market, r.reason): (r.rejected, r.requests) for r in rejects_by_market(spark, folder).collect()}
    assert got == {k: (n, total[k[0]]) for k, n in rejected.items()}
