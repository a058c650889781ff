"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from tickwright.operators.requests import fan_out
from tickwright.plans import fetching, reports, requests


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_and_day_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.symbol_date_filter(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "In(stock_id" in scan and "GreaterThanOrEqual(date" in scan
    assert "ReadSchema" in scan


def test_each_final_body_is_parsed_once(spark, sf001):
    plan = plan_of(fetching.ingest_prices_preview(spark, sf001))
    assert plan.count("parseJson") == 1


def test_request_fanout_needs_no_join(spark, sf001):
    markets = spark.read.parquet(f"{sf001}/symbol_markets.parquet")
    plan = plan_of(fan_out(markets, "DailyStockPrice", [(dt.date(2024, 1, 1), dt.date(2024, 1, 31))] * 3))
    assert "Join" not in plan and "Exchange" not in plan


def test_no_cartesian_products(spark, sf001):
    for df in [requests.price_refetch_plan(spark, sf001), reports.stale_symbols(spark, sf001),
               reports.symbol_coverage(spark, sf001), requests.near_miss_symbols(spark, sf001)]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
