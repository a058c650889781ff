"""Live fetches of the price API and the course catalogue, landing raw responses once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.catalogue import page_plan, probes
from tickwright.operators.requests import request_problems, request_url
from tickwright.sources.http_fetch import Transport, fetch_attempts, land_attempts, urllib_transport
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

CATALOGUE_URL = "https://api.courses.example/api/products/search?category=COURSE&groups="
#: Takes calls (category, page, url) and returns them with status, body and fetched_at.
Caller = Callable[[DataFrame], DataFrame]


def recorded_attempts(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Answers each call (request_id, url) with the attempts that have landed for the address, those of its first request."""
    landed = responses.select("url", F.col("request_id").alias("_asked"), "attempt", "status", "error", "body", "fetched_at")
    first = landed.groupBy("url").agg(F.min("_asked").alias("_asked"))
    return calls.select("request_id", "url").join(first, "url").join(landed.dropDuplicates(["_asked", "attempt"]), ["url", "_asked"]).drop("_asked")


def live_price_fetch(spark: SparkSession, folder: str, transport: Transport | None = None, tasks: int = 8, timeout: float = 30.0,
                     min_interval: float = 0.0, retry_wait: float = 5.0, shared_interval: float = 0.0) -> DataFrame:
    """Fetch every price request that can be served as written and land one row per request and attempt.

    Requests for the same address are fetched once and share the answer.  Unless given a ``transport``, landed responses
    answer.  Calls run in parallel; with ``min_interval`` those of one symbol share a task, which paces them, and with
    ``shared_interval`` one limit holds over all tasks.
    """
    asked = read_table(spark, folder, "price_requests")
    reqs = asked.join(request_problems(asked), "request_id", "left_anti").withColumn("url", request_url())
    calls = reqs.groupBy("url").agg(F.min("request_id").alias("request_id"), F.first("data_id").alias("data_id"))
    if transport is None:
        attempts = recorded_attempts(calls, read_table(spark, folder, "price_responses"))
    else:
        attempts = fetch_attempts(calls, transport=transport, timeout=timeout, tasks=tasks, pace_key="data_id" if min_interval else None,
                                  min_interval=min_interval, retry_wait=retry_wait, shared_interval=shared_interval)
    out = job_folder(spark, "live_price_fetch")
    attempts.drop("request_id").write.parquet(f"{out}/calls")   # a call must not be repeated, so its answer is stored first
    shared = spark.read.parquet(f"{out}/calls").join(reqs.select("request_id", "url"), "url")
    return land_attempts(shared, reqs, f"{out}/responses")


def web_caller(transport: Transport = urllib_transport, headers: dict | None = None, timeout: float = 30.0,
               min_interval: float = 1.0, tasks: int = 8) -> Caller:
    """Calls each URL once, without retries, and calls of one category at least ``min_interval`` seconds apart."""
    def call(calls: DataFrame) -> DataFrame:
        numbered = calls.withColumn("request_id", F.coalesce("page", F.lit(0)).cast("long"))
        answers = fetch_attempts(numbered, transport=transport, headers=headers, timeout=timeout, max_attempts=1,
                                 pace_key="category", min_interval=min_interval, tasks=tasks)
        return numbered.join(answers, ["request_id", "url"], "left").select(*calls.columns, "status", "body", "fetched_at")
    return call


def recorded_caller(pages: DataFrame) -> Caller:
    """Answers each call from landed pages, the latest where a page landed more than once; no call waits."""
    latest = pages.groupBy(F.col("category").alias("_category"), F.col("page").alias("_page")).agg(
        F.max_by(F.struct("status", "body", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("_answer"))

    def call(calls: DataFrame) -> DataFrame:
        same = (F.col("category") == F.col("_category")) & F.col("page").eqNullSafe(F.col("_page"))
        return calls.join(latest, same, "left").select(*calls.columns, "_answer.*")
    return call


def fetch_catalogue(categories: DataFrame, call: Caller, out: str) -> DataFrame:
    """Call each category without a page, then every page that its answer announces; one landed row per call.

    Failed calls are rows like any other: without a status when no answer came.
    """
    spark = categories.sparkSession
    first = categories.select("category", F.lit(None).cast("int").alias("page"), F.concat(F.lit(CATALOGUE_URL), "category").alias("url"))
    call(first).write.parquet(f"{out}/first")
    answered = spark.read.parquet(f"{out}/first")
    plan = page_plan(probes(answered.withColumn("fetch_id", F.lit(None).cast("long"))))
    call(plan).write.parquet(f"{out}/pages")
    return answered.unionByName(spark.read.schema(answered.schema).parquet(f"{out}/pages"))


def live_catalogue_fetch(spark: SparkSession, folder: str, call: Caller | None = None) -> DataFrame:
    """Fetch the catalogue of every known category; unless given a ``call``, landed pages answer."""
    pages = read_table(spark, folder, "catalogue_pages")
    known = pages.where(F.col("category").isNotNull()).select("category").distinct()
    landed = fetch_catalogue(known, call or recorded_caller(pages), job_folder(spark, "live_catalogue_fetch"))
    return landed.select("category", "page", "url", F.col("status").cast("int").alias("status"), "body")
