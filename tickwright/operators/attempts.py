"""Resolve landed fetch attempts into one final answer per request.

Each request may have several landed attempts (retries), and a landed row may
appear twice.  The deciding attempt is the first non-retryable one among
attempts 1 to 4; a retryable attempt is one with no answer, 429 or a 5xx.
Without a deciding attempt the request is ``exhausted`` when attempts 1 to 4
all landed, else ``missing``.

The work is keyed by ``request_id`` only, never by symbol, so a symbol that
carries a large share of all requests does not make a hot partition.  Bodies
are parsed after that shuffle, in parallel over its partitions, and only for
the final attempt of each request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.payload import with_price_payload

MAX_ATTEMPTS = 4


def retryable(status: Column) -> Column:
    """No answer, 429 or 5xx: the fetch should be tried again."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def final_attempts(responses: DataFrame, *, keep_body: bool = False, parse: bool = True) -> DataFrame:
    """Per ``request_id`` of the landed attempts: the final attempt and how the attempts went.

    The final attempt is the deciding one, else the highest landed one.
    Columns: ``request_id``, ``response_id``, ``attempt``, ``url``,
    ``status``, ``error``, ``fetched_at`` (and ``body`` when ``keep_body``),
    ``payload`` = struct<valid, msg, bars> when ``parse``, ``_deciding``,
    ``_retried`` (distinct retryable attempts among 1..4) and ``landed``.
    """
    in_policy = F.coalesce(F.col("attempt").between(1, MAX_ATTEMPTS), F.lit(False))
    deciding = in_policy & ~retryable(F.col("status"))
    # Least first: deciding attempts by number, then the highest of those that the policy counts.
    order = F.struct(~deciding, ~in_policy, F.when(deciding, F.col("attempt")).otherwise(-F.col("attempt")), "response_id")
    answer = F.struct("response_id", "attempt", "status", "error", "url", "fetched_at", "body", deciding.alias("_deciding"))
    # One aggregation, so bodies cross the network once and copies of a landed row are combined.
    final = responses.groupBy("request_id").agg(
        F.min_by(answer, order).alias("_final"),
        F.size(F.collect_set(F.when(in_policy & retryable(F.col("status")), F.col("attempt")))).alias("_retried"),
        F.size(F.collect_set("response_id")).alias("landed"),
    ).select("request_id", "_final.*", "_retried", "landed")
    # Parse after the shuffle: only final attempts, spread over the shuffle partitions,
    # each body once.
    if parse:
        final = with_price_payload(final)
    return final if keep_body else final.drop("body")


def attach_finals(requests: DataFrame, finals: DataFrame) -> DataFrame:
    """Join requests (batch or streaming) to their final attempts and add ``outcome`` and ``attempts``."""
    joined = requests.join(finals, "request_id", "left")
    outcome = (
        F.when(F.col("_deciding"), F.lit("answered"))
        .when(F.col("_retried") == MAX_ATTEMPTS, F.lit("exhausted"))
        .otherwise(F.lit("missing"))
    )
    attempts = (
        F.when(outcome == "answered", F.col("attempt"))
        .when(outcome == "exhausted", F.lit(MAX_ATTEMPTS))
        .otherwise(F.coalesce(F.col("landed"), F.lit(0)))
    )
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("attempts", attempts.cast("int"))
        .withColumn("landed", F.coalesce(F.col("landed"), F.lit(0)))
        .drop("_deciding", "_retried")
    )


def resolve_fetches(requests: DataFrame, responses: DataFrame, *, keep_body: bool = False,
                    parse: bool = True) -> DataFrame:
    """One row per request with its final attempt and outcome.

    Columns: the request's columns; ``response_id``, ``attempt``, ``url``,
    ``status``, ``error``, ``fetched_at`` (and ``body`` when ``keep_body``) of
    the final attempt -- the deciding one, else the highest landed one;
    ``outcome`` ('answered', 'exhausted' or 'missing'); ``attempts`` as the
    retry policy counts them; ``landed`` (distinct landed rows); and, when
    ``parse``, ``payload`` = struct<valid, msg, bars> of the final body.
    """
    # Only attempts of these requests matter; where this join shuffles, the aggregation reuses its partitions.
    mine = responses.join(requests.select("request_id"), "request_id", "left_semi")
    return attach_finals(requests, final_attempts(mine, keep_body=keep_body, parse=parse))


def with_verdict(resolved: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and the reject ``msg`` to resolved fetches.

    reason: 'missing' or 'exhausted' when no attempt decided; 'status' when the
    deciding status is not 200; 'malformed' when a 200 body breaks the bar
    rules; null when accepted.  msg: the body's text ``msg``, else the
    attempt's transport error; null when accepted.
    """
    answered = F.col("outcome") == "answered"
    ok_status = F.col("status") == 200
    valid = F.coalesce(F.col("payload.valid"), F.lit(False))
    accepted = answered & ok_status & valid
    reason = (
        F.when(~answered, F.col("outcome"))
        .when(~ok_status, F.lit("status"))
        .when(~valid, F.lit("malformed"))
    )
    msg = F.when(~accepted, F.coalesce(F.col("payload.msg"), F.col("error")))
    return (resolved.withColumn("accepted", accepted)
            .withColumn("reason", reason)
            .withColumn("msg", msg))


def accepted_bars(verdicts: DataFrame) -> DataFrame:
    """One row per bar of every accepted answer, with ``request_id``, ``fetched_at`` and ``pos``."""
    return (
        verdicts.where(F.col("accepted"))
        .select("request_id", "data_id", "fetched_at", F.posexplode("payload.bars").alias("pos", "bar"))
        .select("request_id", "data_id", "fetched_at", F.col("pos").cast("int").alias("pos"), "bar.*")
    )
