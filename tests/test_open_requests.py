"""Requests whose answers land in other batches, in any order."""

import datetime as dt
import json

import pytest

from tickwright.streaming import jobs
from tickwright.sinks.tables import TableSpace

T0 = dt.datetime(2025, 6, 25, 4, tzinfo=dt.UTC)
BODY = json.dumps({"msg": "success", "data": [{"date": "2025-06-24", "stock_id": "2330", "close": 7.5}]})


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# Made up for the test: (request_id, seconds when asked) and (response_id, request_id, attempt, status, seconds when fetched).
ASKED = [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)]
LANDED = [(10, 1, 1, 200, 5), (20, 2, 1, 503, 1), (21, 2, 2, 404, 30), (30, 3, 1, 200, 31), (40, 4, 1, None, 1), (41, 4, 2, 429, 2), (42, 4, 3, 500, 3),
          (43, 4, 4, 502, 4), (50, 5, 2, 200, 6), (60, 6, 1, 402, 2), (61, 6, 2, 200, 3), (99, 9, 1, 200, 1), (10, 1, 1, 200, 5)]
WANT = [(1, "answered", 200, at(5)), (2, "answered", 404, at(30)), (3, "given_up", None, None), (4, "given_up", None, None),
        (5, "answered", 200, at(6)), (6, "answered", 402, at(2)), (7, "given_up", None, None)]


@pytest.mark.parametrize("order", [1, -1])
def test_outcomes_do_not_depend_on_arrival(spark, scratch, order):
    asked = spark.createDataFrame([(i, "DailyStockPrice", "2330", T0.date(), T0.date(), at(s)) for i, s in ASKED],
                                  "request_id long, dataset string, data_id string, start_date date, end_date date, requested_at timestamp")
    landed = spark.createDataFrame([(r, i, "2330", n, status, BODY, at(s)) for r, i, n, status, s in LANDED],
                                   "response_id long, request_id long, data_id string, attempt int, status int, body string, fetched_at timestamp")
    landed.write.parquet(f"{scratch}/price_responses.parquet")
    stored = "date date, stock_id string, Trading_Volume long, Trading_money long, open double, max double, min double, close double, spread double, Trading_turnover long"
    spark.createDataFrame([], stored).write.parquet(f"{scratch}/stored_prices.parquet")
    spark.createDataFrame([], asked.schema).write.parquet(f"{scratch}/in/requests/none")
    spark.createDataFrame([], landed.schema).write.parquet(f"{scratch}/in/answers/none")

    def run(ended):
        return jobs.streaming_open_requests(spark, scratch, out=f"{scratch}/out", source=f"{scratch}/in/requests/*", answers=f"{scratch}/in/answers/*", ended=ended)

    # Each half of the answers arrives in a run of its own, before or after the requests.
    steps = [(asked, "requests"), (landed.where("response_id % 2 = 0"), "answers"), (landed.where("response_id % 2 = 1"), "answers")][::order]
    for i, (rows, kind) in enumerate(steps):
        rows.coalesce(1).write.parquet(f"{scratch}/in/{kind}/{i}")
        run(ended=False)
    got = [(r.request_id, r.outcome, r.status, r.answered_at and r.answered_at.astimezone(dt.UTC)) for r in run(ended=True).orderBy("request_id").collect()]
    assert got == WANT
    prices = TableSpace(spark, f"{scratch}/out/tables").read("keyed_prices").collect()
    assert [(r.stock_id, r.close, r._v_request_id) for r in prices] == [("2330", 7.5, 5)]
