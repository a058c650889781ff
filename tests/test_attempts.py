"""Retry policy and the status split over scripted attempts."""

import datetime as dt

from tickwright.operators.attempts import resolve_fetches, with_verdict
from tickwright.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA

OK = '{"msg": "success", "status": 200, "data": [{"date": "2024-01-02", "stock_id": "0066", "close": 40.2}]}'
T0 = dt.datetime(2024, 1, 2, 12, 0, 0)


def requests(spark, ids):
    rows = [(i, "DailyStockPrice", "0066", dt.date(2024, 1, 1), dt.date(2024, 1, 2), T0) for i in ids]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def responses(spark, script):
    """script: list of (request_id, attempt, status, body, error)."""
    rows = []
    for n, (rid, att, status, body, err) in enumerate(script):
        rows.append((rid * 10 + att, rid, "DailyStockPrice", "0066", dt.date(2024, 1, 1), dt.date(2024, 1, 2),
                     "u", att, status, err, body, T0 + dt.timedelta(seconds=5 * att)))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_retry_outcomes(spark):
    script = [
        (1, 1, 503, "x", None), (1, 2, None, None, "read timeout"), (1, 3, 200, OK, None),   # answered on 3
        (2, 1, 429, "{}", None), (2, 2, 502, "x", None), (2, 3, 503, "x", None), (2, 4, None, None, "read timeout"),
        (3, 1, 503, "x", None), (3, 2, 503, "x", None),                                    # worker lost
        (5, 1, 404, '{"msg": "not found", "status": 404}', None),
        (6, 1, 200, '{"msg": "success", "data": [', None),                                  # truncated
    ]
    dup = script + [script[0], script[2]]        # rows landed twice
    got = {r.request_id: r for r in with_verdict(resolve_fetches(requests(spark, [1, 2, 3, 4, 5, 6]),
                                                                responses(spark, dup))).collect()}
    assert (got[1].outcome, got[1].attempts, got[1].accepted) == ("answered", 3, True)
    assert (got[2].outcome, got[2].attempts, got[2].reason, got[2].status) == ("exhausted", 4, "exhausted", None)
    assert (got[3].outcome, got[3].attempts, got[3].reason, got[3].status) == ("missing", 2, "missing", 503)
    assert (got[4].outcome, got[4].attempts, got[4].reason, got[4].status) == ("missing", 0, "missing", None)
    assert (got[5].reason, got[5].status, got[5].msg) == ("status", 404, "not found")
    assert (got[6].reason, got[6].msg) == ("malformed", None)
    assert sum(1 for r in got.values() if r.accepted) == 1


def test_every_request_lands_on_one_side(spark, sf001):
    from tickwright.plans.fetching import status_split
    df = status_split(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({r.request_id for r in rows})
    assert all((r.accepted and r.reason is None) or (not r.accepted and r.reason) for r in rows)
