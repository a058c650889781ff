"""Request planning jobs: what to fetch, where to route it, and what to fetch again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.operators import requests as R
from tickwright.plans.fetching import outcomes_of, verdicts_of
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

DATASET = "DailyStockPrice"
# Inclusive request windows: the full history and the latest month.
WINDOWS = [(dt.date(2024, 1, 1), dt.date(2025, 6, 30)), (dt.date(2025, 6, 2), dt.date(2025, 6, 30))]
REFRESH_FIRST = dt.date(2024, 1, 1)
REFRESH_END = dt.date(2025, 6, 30)
TOP_K = 10


def request_fanout(spark: SparkSession, folder: str, dataset: str = DATASET,
                   windows=tuple(WINDOWS)) -> DataFrame:
    """One request per listed symbol and window."""
    return R.fan_out(read_table(spark, folder, "symbol_markets"), dataset, list(windows))


def market_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The market of each request: the exact symbol's listing, else the default market."""
    reqs = read_table(spark, folder, "price_requests").select("request_id", "data_id")
    return R.route_markets(reqs, read_table(spark, folder, "symbol_markets")).select("request_id", "data_id", "market")


def url_template(spark: SparkSession, folder: str) -> DataFrame:
    """Request URL and export file name of each request."""
    reqs = read_table(spark, folder, "price_requests")
    return reqs.select("request_id", R.request_url().alias("url"), R.export_file_name().alias("file_name"))


def request_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated identical requests collapsed into one fetch each."""
    return R.coalesce_requests(read_table(spark, folder, "price_requests"))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be served as written; they go to the rejects table, not the API."""
    flagged = R.request_problems(read_table(spark, folder, "price_requests"))
    path = f"{job_folder(spark, 'request_validation')}/rejects"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def near_miss_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols that only match a listing after trimming and upper-casing."""
    return R.near_miss_symbols(read_table(spark, folder, "price_requests"), read_table(spark, folder, "symbol_markets"))


def top_requested_symbols(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The most requested symbols, to size per-symbol load and spot hot keys."""
    return R.top_requested(read_table(spark, folder, "price_requests"), k)


def refresh_window_plan(spark: SparkSession, folder: str, dataset: str = DATASET,
                        first: dt.date = REFRESH_FIRST, end: dt.date = REFRESH_END) -> DataFrame:
    """Next incremental refresh: each listed symbol from the day after its last stored bar."""
    return R.refresh_windows(read_table(spark, folder, "symbol_markets"), read_table(spark, folder, "stored_prices"),
                             dataset, first, end)


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests by reason and status, with requests and distinct symbols."""
    landed = verdicts_of(spark, folder)
    return (landed.where(~F.col("accepted")).groupBy("reason", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("data_id").alias("symbols"))
            .select("reason", F.col("status").cast("int").alias("status"), "requests", "symbols"))


def rejects_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per market and reason beside all requests of the market, to spot a failing worker."""
    routed = R.route_markets(verdicts_of(spark, folder), read_table(spark, folder, "symbol_markets"))
    counted = routed.groupBy("market", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    # Ordered and summed per market only after counting: a handful of rows.
    in_market = F.sum("rejected").over(Window.partitionBy("market"))
    return counted.withColumn("requests", in_market).where(F.col("reason").isNotNull())


def price_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct symbol windows to request again: no answer came, and no copy of the window was answered."""
    landed = outcomes_of(spark, folder)
    unanswered = F.col("outcome") != "answered"
    grouped = landed.groupBy(*R.REQUEST_KEY).agg(
        F.count(F.when(unanswered, F.lit(1))).alias("requests"),
        F.max(F.when(unanswered, F.col("requested_at"))).alias("last_requested_at"),
        F.max((~unanswered).cast("int")).alias("_answered"))
    return grouped.where((F.col("requests") > 0) & (F.col("_answered") == 0)).drop("_answered")


def unserved_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols for which no request ever returned a bar."""
    landed = verdicts_of(spark, folder)
    got_bar = F.col("accepted") & (F.size("payload.bars") > 0)
    per = (landed.where(F.col("data_id").isNotNull()).groupBy("data_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(got_bar.cast("int")).alias("_served")))
    return per.where(F.col("_served") == 0).drop("_served")


def fetch_wait_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: requests, those answered, and how long answered requests waited for their final answer.

    The wait runs from ``requested_at`` to the deciding attempt's ``fetched_at``,
    in whole milliseconds; a slow market shows up as a long tail.
    """
    routed = R.route_markets(outcomes_of(spark, folder), read_table(spark, folder, "symbol_markets"))
    answered = F.col("outcome") == "answered"
    wait_ms = F.floor((F.unix_micros("fetched_at") - F.unix_micros("requested_at")) / 1000).cast("bigint")
    return routed.groupBy("market").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(answered, F.lit(1))).alias("answered"),
        F.sum(F.when(answered, wait_ms)).alias("total_wait_ms"),
        F.max(F.when(answered, wait_ms)).alias("max_wait_ms"),
        F.count(F.when(answered & (wait_ms > 60_000), F.lit(1))).alias("over_one_minute"))
