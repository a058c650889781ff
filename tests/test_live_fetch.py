"""Live fetch: timeouts, bounded retries and pacing, with a scripted transport in place of the network."""

import json
import os
import time

from pyspark.sql import functions as F

from tickwright.operators.attempts import resolve_fetches, with_verdict
from tickwright.plans.live import fetch_catalogue, live_price_fetch, web_caller
from tickwright.sources.http_fetch import fetch_attempts, land_attempts, next_turn


def test_retries_and_landing(spark, scratch):
    import datetime as dt

    # Defined here so Spark ships it to the Python workers by value.
    def scripted(url, headers, timeout):
        # Made-up answers keyed by the URL: flaky twice, always failing, or fine at once.
        assert timeout > 0
        if "flaky" in url:
            stamp = f"/tmp/{url.rsplit('/', 1)[-1]}-{headers['run']}"
            import os
            n = int(open(stamp).read()) if os.path.exists(stamp) else 0
            open(stamp, "w").write(str(n + 1))
            if n < 2:
                return 503, "busy", None
        if "down" in url:
            return None, None, "read timeout"
        return 200, '{"msg": "success", "data": []}', None

    run = str(time.time_ns())
    reqs = spark.createDataFrame(
        [(1, "DailyStockPrice", "A", dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), "http://x/flaky1"),
         (2, "DailyStockPrice", "B", dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), "http://x/down"),
         (3, "DailyStockPrice", "A", dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), "http://x/ok")],
        "request_id long, dataset string, data_id string, start_date date, end_date date, requested_at timestamp, "
        "url string")
    started = time.monotonic()
    attempts = fetch_attempts(reqs, transport=scripted, headers={"run": run}, retry_wait=0.05, pace_key="data_id",
                              min_interval=0.2, tasks=2)
    landed = land_attempts(attempts, reqs, f"{scratch}/landed")
    assert time.monotonic() - started > 0.2 * 3
    per = {r.request_id: r for r in with_verdict(resolve_fetches(reqs.drop("url"), landed)).collect()}
    assert (per[1].outcome, per[1].attempts, per[1].accepted) == ("answered", 3, True)
    assert (per[2].outcome, per[2].attempts, per[2].msg) == ("exhausted", 4, "read timeout")
    assert (per[3].outcome, per[3].attempts) == ("answered", 1)


def test_requests_that_cannot_be_served_are_not_sent(spark, scratch):
    def scripted(url, headers, timeout):   # a made-up answer to every request
        return 200, '{"msg": "success", "data": []}', None

    days = "date'2024-01-01', date'2024-01-02', timestamp'2024-01-03'"
    spark.sql(f"""SELECT * FROM VALUES (1L, 'DailyStockPrice', 'A', {days}), (2L, 'DailyStockPrice', NULL, {days}),
        (3L, 'DailyStockPrice', ' A', {days}), (4L, 'DailyStockPrice', 'A', date'2024-02-01', date'2024-01-02', timestamp'2024-01-03')
        AS t(request_id, dataset, data_id, start_date, end_date, requested_at)""").write.parquet(f"{scratch}/price_requests.parquet")
    landed = live_price_fetch(spark, scratch, transport=scripted, tasks=2).collect()
    assert [(r.request_id, r.attempt, r.status) for r in landed] == [(1, 1, 200)]


def test_catalogue_pages_are_paced_and_a_failed_page_stops_nothing(spark, scratch):
    def scripted(url, headers, timeout):   # made-up answers: three pages a category, of which the second fails
        import time
        assert headers == {"User-Agent": "shop-reader"} and timeout == 7.0
        if url.endswith("&page=2"):
            return None, None, "read timeout"
        return 200, f'{{"_metadata": {{"limit": 10, "count": 21}}, "at": {time.monotonic()}}}', None

    categories = spark.createDataFrame([("art",), ("code",)], "category string")
    call = web_caller(scripted, {"User-Agent": "shop-reader"}, timeout=7.0, min_interval=0.3, tasks=2)
    landed = fetch_catalogue(categories, call, f"{scratch}/catalogue")
    got = {(r.category, r.page): r for r in landed.collect()}
    assert got.keys() == {(c, p) for c in ("art", "code") for p in (None, 1, 2, 3)}
    assert {k: r.status for k, r in got.items() if r.status != 200} == {("art", 2): None, ("code", 2): None}
    assert landed.collect() == landed.collect()   # landed once: reading again fetches nothing
    for c in ("art", "code"):
        at = [json.loads(got[c, p].body)["at"] for p in (1, 3)]
        assert abs(at[1] - at[0]) >= 0.3


def test_turns_of_all_tasks_keep_their_distance():
    moments = []
    for task in range(4):
        now = 1000.0
        for _ in range(6):
            now = next_turn(now, task, 4, 0.5)
            moments.append(now)
            now += 0.7 * task   # slow calls miss turns and wait for their next one
    moments.sort()
    assert all(b - a >= 0.5 - 1e-6 for a, b in zip(moments, moments[1:]))


def test_one_limit_over_several_tasks(spark, scratch):
    def scripted(url, headers, timeout):
        with open(f"{scratch}/{os.getpid()}-{time.time_ns()}", "w"):
            return 200, "{}", None

    calls = spark.range(12).select(F.col("id").alias("request_id"), F.lit("u").alias("url"))
    assert fetch_attempts(calls, transport=scripted, tasks=3, shared_interval=0.2).count() == 12
    made = sorted((int(name.split("-")[1]), name.split("-")[0]) for name in os.listdir(scratch))
    assert len({process for _, process in made}) > 1
    assert all(b - a > 0.1e9 for (a, _), (b, _) in zip(made, made[1:]))


def test_landed_responses_answer_and_equal_requests_share_them(spark, sf001):
    landed = live_price_fetch(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/price_requests.parquet")
    assert landed.join(requests, "request_id", "left_anti").count() == 0 < landed.count()
    per_url = landed.groupBy("url", "attempt").agg(F.count_distinct("body", "status", "fetched_at").alias("n"))
    assert per_url.where("n > 1").count() == 0
