"""Price requests that stay open until their answer lands, however many batches later.

Requests and landed attempts are two streams that may arrive in any order.  What is known of a request lies in
checkpointed streaming state and is dropped as soon as the request is closed: when its deciding attempt and all
attempts before it have landed, or when all attempts have failed.  Whatever is still open when both streams end is
closed then.  Time limits compare the time stamps of answer and request, so a row that arrives late is never lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwright.functions.payload import with_price_payload
from tickwright.operators.attempts import MAX_ATTEMPTS, accepted_bars, retryable
from tickwright.schemas import API_KEY, API_NAMES
from tickwright.streaming.refresh import BAR_VERSION, PriceRequestStream, run_until_caught_up, versioned_upsert, write_batch_partition

#: What is known of a request.  NONE stands for an absent number; ``failed`` has one bit per failed attempt.
KNOWN = "asked_at long, attempt int, status int, answered_at long, response_id long, failed int"
NONE = -1


def request_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests and the attempts that the retry policy counts, as rows of one stream; times in microseconds."""
    none = F.lit(NONE)
    asked = requests.select("request_id", F.unix_micros("requested_at").alias("asked_at"), none.alias("attempt"), none.alias("status"),
                            none.cast("long").alias("fetched_at"), none.cast("long").alias("response_id"), F.lit(False).alias("failed"))
    landed = responses.where(F.col("attempt").between(1, MAX_ATTEMPTS)).select(
        "request_id", none.cast("long").alias("asked_at"), F.col("attempt").cast("int").alias("attempt"), F.coalesce(F.col("status"), none).cast("int").alias("status"),
        F.unix_micros("fetched_at").alias("fetched_at"), "response_id", retryable(F.col("status")).alias("failed"))
    return asked.union(landed)


def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new rows of one request to what is known of it, and tell the result."""
    asked_at, attempt, status, answered_at, response_id, failed = state.get if state.exists else (NONE, NONE, NONE, NONE, NONE, 0)
    for frame in frames:
        for row in frame.itertuples():
            if row.attempt == NONE:
                asked_at = int(row.asked_at)
            elif row.failed:
                failed |= 1 << int(row.attempt)
            elif attempt == NONE or (row.attempt, row.response_id) < (attempt, response_id):
                attempt, status, answered_at, response_id = int(row.attempt), int(row.status), int(row.fetched_at), int(row.response_id)
    earlier = range(1, MAX_ATTEMPTS + 1 if attempt == NONE else attempt)
    closed = asked_at != NONE and all(failed >> k & 1 for k in earlier)
    if closed:
        state.remove()
    else:
        state.update((asked_at, attempt, status, answered_at, response_id, failed))
    yield pd.DataFrame([(key[0], closed, asked_at, status, answered_at, response_id)], columns=["request_id", "closed", "asked_at", "status", "answered_at", "response_id"])


class OpenRequests:
    """Follows requests under ``out``: their outcomes, a log of those given up, and the keyed prices of the answered ones."""

    def __init__(self, spark: SparkSession, responses: DataFrame, stored: DataFrame, out: str, limit_seconds: int):
        self.spark, self.responses, self.out, self.limit = spark, responses, out, limit_seconds * 1_000_000
        self.table = PriceRequestStream(spark, responses, out)
        self.table.start_keyed(stored)

    def follow_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Note what a batch tells of each request, and settle those that it closes."""
        write_batch_partition(batch, f"{self.out}/told", batch_id)
        self._settle(self.spark.read.parquet(f"{self.out}/told/batch_id={batch_id}").where("closed"), str(batch_id))

    def _settle(self, closed: DataFrame, name: str) -> None:
        """Store the outcomes of closed requests and the bars of those answered in time; a replay stores the same again."""
        in_time = (F.col("answered_at") != NONE) & (F.col("answered_at") - F.col("asked_at") <= self.limit)
        outcomes = closed.where(F.col("asked_at") != NONE).select(
            "request_id", F.when(in_time, "answered").otherwise("given_up").alias("outcome"), F.when(in_time, F.col("status")).alias("status"),
            F.when(in_time, F.timestamp_micros("answered_at")).alias("answered_at"), F.when(in_time, F.col("response_id")).alias("response_id"))
        outcomes.write.mode("overwrite").parquet(f"{self.out}/outcomes/settled={name}")
        good = self.spark.read.schema(outcomes.schema).parquet(f"{self.out}/outcomes/settled={name}").where("outcome = 'answered' and status = 200")
        low, high = good.agg(F.min("response_id"), F.max("response_id")).first()
        if low is None:
            return
        # The range of ids reaches the scan, so a batch doesn't read the whole archive.
        bodies = self.responses.where(F.col("response_id").between(low, high)).join(good.select("response_id"), "response_id", "left_semi").dropDuplicates(["response_id"])
        bars = accepted_bars(with_price_payload(bodies).withColumn("accepted", F.col("payload.valid")))
        versions = [F.col(c).alias(v) for c, v in zip(("fetched_at", "request_id", "pos"), BAR_VERSION)]
        versioned_upsert(self.table.space, "keyed_prices", bars.select(*API_NAMES, *versions), API_KEY, "date", BAR_VERSION, f"{self.out}/staging/{name}")

    def close_all(self) -> None:
        """Settle every request that is still open; call it when both streams have ended."""
        told = self.spark.read.parquet(f"{self.out}/told")
        last = told.groupBy("request_id").agg(F.max_by(F.struct(*(c for c in told.columns if c != "request_id")), "batch_id").alias("last"))
        ever_closed = told.where("closed").select("request_id")
        self._settle(last.join(ever_closed, "request_id", "left_anti").select("request_id", "last.*"), "end")

    def outcomes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/outcomes").select("request_id", "outcome", "status", "answered_at")

    def given_up(self) -> DataFrame:
        """The log of requests without an answer in time, each once."""
        return self.outcomes().where("outcome = 'given_up'").select("request_id")

    def run(self, requests: DataFrame, responses: DataFrame) -> None:
        """Follow both streams until they are caught up; open requests wait in the checkpoint for the next call."""
        told = request_events(requests, responses).groupBy("request_id").applyInPandasWithState(
            follow, "request_id long, closed boolean, asked_at long, status int, answered_at long, response_id long", KNOWN, "update", GroupStateTimeout.NoTimeout)
        run_until_caught_up(told, self.follow_batch, f"{self.out}/checkpoint", output_mode="update")
