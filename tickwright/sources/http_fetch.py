"""Live HTTP fetch of request rows, landing one row per attempt.

Requests are spread over Spark tasks; each task fetches its rows in turn
with a timeout on every call, retries a retryable failure (no answer, 429,
5xx) up to ``max_attempts`` in all, ``retry_wait`` seconds apart, and paces
calls that share a ``pace_key`` (all rows of one key go to one task, which
waits ``min_interval`` seconds between them).  With ``shared_interval`` one
limit holds for all calls of all tasks instead: the tasks take turns by the
clock, each with time slots of its own, so a busy key is spread over tasks and
two calls still keep their distance.  The landed attempts have the
layout of the ``price_responses`` table, so the replay operators resolve them
exactly like landed history.  Land the result once (write it) before using
it: every action on the lazy plan would fetch again.
"""

from __future__ import annotations

import http.client
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (url, headers, timeout) -> (status or None, body or None, error or None)
Transport = Callable[[str, dict, float], tuple]

ATTEMPT_SCHEMA = ("request_id long, attempt int, url string, status int, error string, body string, "
                  "fetched_at timestamp")


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple:
    """GET ``url`` with ``urllib``; HTTP errors keep their status and body, transport errors give none."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace"), None
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, OSError) as e:
        reason = getattr(e, "reason", e)
        return None, None, "read timeout" if isinstance(reason, TimeoutError) else str(reason)


def _retryable(status) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def next_turn(now: float, task: int, tasks: int, interval: float) -> float:
    """The first moment after ``now`` that belongs to ``task``; any two moments of two tasks are ``interval`` apart or more."""
    cycle = tasks * interval
    return (math.floor((now - task * interval) / cycle) + 1) * cycle + task * interval


def _fetch_partition(transport: Transport, headers: dict, timeout: float, max_attempts: int, retry_wait: float,
                     min_interval: float, has_key: bool, shared_interval: float, tasks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call: dict = {}
        task = TaskContext.get().partitionId()
        for pdf in batches:
            out = []
            keys = pdf["_pace"] if has_key else [None] * len(pdf)
            for rid, url, key in zip(pdf["request_id"], pdf["url"], keys):
                for attempt in range(1, max_attempts + 1):
                    wait = min_interval - (time.monotonic() - last_call.get(key, -1e18))
                    if wait > 0:
                        time.sleep(wait)
                    if shared_interval:
                        now = time.time()
                        time.sleep(next_turn(now, task, tasks, shared_interval) - now)
                    last_call[key] = time.monotonic()
                    status, body, error = transport(url, headers, timeout)
                    out.append((int(rid), attempt, url, status, error, body,
                                pd.Timestamp.now(tz="UTC")))
                    if not _retryable(status) or attempt == max_attempts:
                        break
                    time.sleep(retry_wait)
            yield pd.DataFrame(out, columns=["request_id", "attempt", "url", "status", "error", "body", "fetched_at"])
    return run


def fetch_attempts(requests: DataFrame, *, transport: Transport = urllib_transport, headers: dict | None = None,
                   timeout: float = 30.0, max_attempts: int = 4, retry_wait: float = 5.0,
                   pace_key: str | None = None, min_interval: float = 0.0, tasks: int = 8,
                   shared_interval: float = 0.0) -> DataFrame:
    """Fetch ``url`` of every row of ``requests`` (with ``request_id``); one row per attempt.

    With ``pace_key`` each key's rows are fetched by one task, at most one
    call per ``min_interval`` seconds per key; other keys run in parallel.
    With ``shared_interval`` any two calls of the whole job are that many seconds apart.
    """
    cols = ["request_id", "url"] + ([F.col(pace_key).alias("_pace")] if pace_key else [])
    rows = requests.select(*cols)
    rows = rows.repartition(tasks, "_pace").sortWithinPartitions("_pace") if pace_key else rows.repartition(tasks)
    fn = _fetch_partition(transport, headers or {}, timeout, max_attempts, retry_wait, min_interval,
                          pace_key is not None, shared_interval, tasks)
    return rows.mapInPandas(fn, ATTEMPT_SCHEMA)


def land_attempts(attempts: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write fetched attempts once in the landed-response layout and return the landed copy."""
    spark = attempts.sparkSession
    req = requests.select("request_id", "dataset", "data_id", "start_date", "end_date")
    landed = attempts.join(req, "request_id", "left").select(
        (F.col("request_id") * F.lit(1000) + F.col("attempt")).alias("response_id"), "request_id", "dataset",
        "data_id", "start_date", "end_date", "url", "attempt", "status", "error", "body",
        F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    landed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
