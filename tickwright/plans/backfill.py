"""Backfill of the keyed price table in separate runs, each with a log of what it changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.attempts import accepted_bars
from tickwright.plans.fetching import REJECT_COLUMNS, fetch_verdicts, land_fetches, latest_bars
from tickwright.plans.ingest import KEYED_PRICE_TABLE
from tickwright.schemas import API_KEY, API_NAMES, API_SCHEMA, API_VALUE_NAMES
from tickwright.sinks.tables import TableSpace
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder, passing_folder

#: Midnight in the exchange's time zone, UTC+8, at which the second and the third run begin.
CUTS = (dt.datetime(2024, 6, 30, 16, tzinfo=dt.UTC), dt.datetime(2024, 12, 31, 16, tzinfo=dt.UTC))
RUN_LOG_SCHEMA = "requests bigint, rejected bigint, new_keys bigint, replaced_keys bigint, changed_keys bigint, table_rows bigint"


class PriceBackfill:
    """Backfill runs that store into one keyed table under ``out``, with the log and the rejects of each run beside it."""

    def __init__(self, spark: SparkSession, out: str, responses: DataFrame, stored: DataFrame):
        self.spark, self.out, self.responses = spark, out.rstrip("/"), responses
        self.space = TableSpace(spark, f"{self.out}/tables")
        self.space.create_filled(KEYED_PRICE_TABLE, stored.select(*API_NAMES), API_SCHEMA, partition_by=["date"])

    def changes(self, winners: DataFrame) -> DataFrame:
        """One row that counts new, replaced and changed keys among incoming rows, before they are stored."""
        table = self.space.read(KEYED_PRICE_TABLE).withColumn("_there", F.lit(True))
        old = table.select(*API_KEY, "_there", F.struct(*API_VALUE_NAMES).alias("_old"))
        both = winners.select(*API_KEY, F.struct(*API_VALUE_NAMES).alias("_new")).join(old, API_KEY, "left")
        there = F.col("_there").isNotNull()
        return both.agg(F.count_if(~there).alias("new_keys"), F.count_if(there).alias("replaced_keys"),
                        F.count_if(there & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed_keys"))

    def run(self, number: int, requests: DataFrame) -> None:
        """Upsert the bars of ``requests``; log and rejects replace those of an earlier run with the same number.

        The run may be repeated at any time.  Only its table rows, log and rejects remain.
        """
        with passing_folder(self.spark, "backfill") as work:
            landed = land_fetches(self.spark, fetch_verdicts(requests, self.responses), f"{work}/fetches")
            landed.where(~F.col("accepted")).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(f"{self.out}/rejects/run={number}")
            latest_bars(accepted_bars(landed)).select(*API_NAMES).write.parquet(f"{work}/winners")
            winners = self.spark.read.schema(API_SCHEMA).parquet(f"{work}/winners")
            self.changes(winners).write.parquet(f"{work}/changes")
            self.space.upsert(KEYED_PRICE_TABLE, winners, API_KEY, "date", f"{work}/staging")
            counted = landed.agg(F.count("*").alias("requests"), F.count_if(~F.col("accepted")).alias("rejected"))
            rows = self.space.read(KEYED_PRICE_TABLE).agg(F.count("*").alias("table_rows"))
            log = counted.join(self.spark.read.parquet(f"{work}/changes"), F.lit(True)).join(rows, F.lit(True))   # one row each
            log.write.mode("overwrite").parquet(f"{self.out}/log/run={number}")

    def log(self) -> DataFrame:
        """One row per run, in the order of their numbers."""
        return self.spark.read.schema(f"run int, {RUN_LOG_SCHEMA}").parquet(f"{self.out}/log")


def backfill_runs(spark: SparkSession, folder: str, cuts: Sequence[dt.datetime] = CUTS, out: str | None = None) -> DataFrame:
    """Backfill the requests before the first cut, those before the next, and so on to the last; returns the run log."""
    job = PriceBackfill(spark, out or job_folder(spark, "backfill_runs"), read_table(spark, folder, "price_responses"),
                        read_table(spark, folder, "stored_prices"))
    requests = read_table(spark, folder, "price_requests")
    edges = [None, *cuts, None]
    for number, (start, end) in enumerate(zip(edges, edges[1:]), 1):
        inside = F.lit(True) if start is None else F.col("requested_at") >= F.lit(start)
        job.run(number, requests.where(inside if end is None else inside & (F.col("requested_at") < F.lit(end))))
    return job.log().select("run", "requests", "rejected", "new_keys", "replaced_keys", "changed_keys", "table_rows")
