"""Price fetch jobs: replay landed attempts, split accepted from rejected, unnest bars.

Fetching has a side effect, so every job lands the final response of each
request once (``land_fetches``) and derives all its outputs -- accepted bars,
rejects, tables and files -- from that one copy.  Retried tasks and repeated
actions then never fetch or parse again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.attempts import accepted_bars, resolve_fetches, with_verdict
from tickwright.operators.merge import latest_per_key
from tickwright.schemas import API_NAMES
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

REJECT_COLUMNS = ["request_id", "dataset", "data_id", "start_date", "end_date", "reason", "status", "msg",
                  "attempts"]


def fetch_verdicts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Final answer of every request with ``accepted``, ``reason`` and ``msg``."""
    return with_verdict(resolve_fetches(requests, responses))


def land_fetches(spark: SparkSession, verdicts: DataFrame, folder: str) -> DataFrame:
    """Write the resolved fetches once and return the landed copy."""
    verdicts.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def verdicts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved fetches of ``folder``'s requests, for reports that only read them."""
    return fetch_verdicts(read_table(spark, folder, "price_requests"), read_table(spark, folder, "price_responses"))


def outcomes_of(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with the outcome of their fetch; no body is parsed."""
    return resolve_fetches(read_table(spark, folder, "price_requests"), read_table(spark, folder, "price_responses"), parse=False)


def landed_verdicts(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, str]:
    """Resolve the requests of ``folder`` against their landed attempts, land them, and return the copy."""
    out = job_folder(spark, job)
    verdicts = fetch_verdicts(read_table(spark, folder, "price_requests"),
                              read_table(spark, folder, "price_responses"))
    return land_fetches(spark, verdicts, f"{out}/fetches"), out


def write_rejects(verdicts: DataFrame, path: str) -> DataFrame:
    """Write rejected requests with reason, status and message to their own table."""
    rejects = verdicts.where(~F.col("accepted")).select(*REJECT_COLUMNS)
    rejects.write.mode("overwrite").parquet(path)
    return rejects


def api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One landed response per request: the final attempt as landed, and the attempts used."""
    out = job_folder(spark, "api_scan")
    resolved = resolve_fetches(read_table(spark, folder, "price_requests"),
                               read_table(spark, folder, "price_responses"), keep_body=True, parse=False)
    landed = land_fetches(spark, resolved, f"{out}/responses")
    return landed.select(
        "request_id", "dataset", "data_id", "start_date", "end_date", "url", "status", "error", "body",
        "fetched_at", F.coalesce(F.col("attempt"), F.lit(0)).cast("int").alias("attempts"))


def fetch_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the bounded retry policy per request: answered, exhausted or missing."""
    resolved = resolve_fetches(read_table(spark, folder, "price_requests"),
                               read_table(spark, folder, "price_responses"), parse=False)
    final_status = F.when(F.col("outcome") != "missing", F.col("status"))
    return resolved.select("request_id", "outcome", "attempts", final_status.cast("int").alias("final_status"))


def status_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every request on exactly one side: accepted, or rejected with reason, status and message."""
    landed, out = landed_verdicts(spark, folder, "status_split")
    write_rejects(landed, f"{out}/rejects")
    return landed.select("request_id", "accepted", "reason", F.col("status").cast("int").alias("status"), "msg")


def payload_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per bar of every accepted response, with its array position."""
    return accepted_bars(verdicts_of(spark, folder)).select("request_id", "pos", *API_NAMES)


def ingest_prices_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and parse every request's bars and return them; nothing is stored."""
    verdicts = fetch_verdicts(read_table(spark, folder, "price_requests"),
                              read_table(spark, folder, "price_responses"))
    return accepted_bars(verdicts).select(*API_NAMES)


def latest_bars(bars: DataFrame) -> DataFrame:
    """The last bar per (stock_id, date) by (fetch time, request_id, array position)."""
    return latest_per_key(bars.select(*API_NAMES, "fetched_at", "request_id", "pos"),
                          ["stock_id", "date"], ["fetched_at", "request_id", "pos"])


def latest_per_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Last incoming bar per symbol and day, with the request and position it came from."""
    return latest_bars(accepted_bars(verdicts_of(spark, folder))).select(*API_NAMES, "request_id", "pos")
