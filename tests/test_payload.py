"""Bar payload rules: types are checked as JSON types, values are read as sent."""

import json

import pytest
from pyspark.sql import functions as F

from tickwright.functions.payload import price_payload

GOOD_BAR = {"date": "2024-01-02", "stock_id": "0066", "Trading_Volume": 57587091, "Trading_money": 2309242349,
            "open": 40.0, "max": 40.29, "min": 39.87, "close": 40.2, "spread": -0.35, "Trading_turnover": 97441}


def body(*bars, **extra):
    return json.dumps({"msg": "success", "status": 200, "data": list(bars), **extra})


def payload_of(spark, text):
    df = spark.createDataFrame([(text,)], "body string")
    return df.select(price_payload(F.col("body")).alias("p")).first()["p"]


def test_good_body_keeps_values_exactly(spark):
    p = payload_of(spark, body(GOOD_BAR, dict(GOOD_BAR, date="2024-01-03", stock_id="00123F")))
    assert p.valid and p.msg == "success"
    assert [b.stock_id for b in p.bars] == ["0066", "00123F"]
    assert p.bars[0].Trading_money == 2309242349 and p.bars[0].close == 40.2
    assert str(p.bars[1].date) == "2024-01-03"


def test_single_precision_artefacts_survive(spark):
    p = payload_of(spark, body(dict(GOOD_BAR, close=30.610000610351562)))
    assert p.bars[0].close == 30.610000610351562


def test_integer_price_is_a_number_and_nulls_stay_null(spark):
    p = payload_of(spark, body(dict(GOOD_BAR, open=40, spread=None), {"date": "2024-01-04", "stock_id": "1"}))
    assert p.valid
    assert p.bars[0].open == 40.0 and p.bars[0].spread is None
    assert p.bars[1].close is None and p.bars[1].Trading_Volume is None


def test_empty_data_is_valid_without_bars(spark):
    p = payload_of(spark, body())
    assert p.valid and p.bars == []


def test_unknown_keys_are_ignored(spark):
    p = payload_of(spark, body(dict(GOOD_BAR, extra=[1, 2]), stray="x"))
    assert p.valid and len(p.bars) == 1


@pytest.mark.parametrize("bad", [
    dict(GOOD_BAR, close="40.2"),            # price sent as text
    dict(GOOD_BAR, Trading_Volume=1.5),      # fractional count
    dict(GOOD_BAR, Trading_Volume=1.0),      # count written as a decimal
    dict(GOOD_BAR, Trading_money=2 ** 64),   # beyond 64 bits
    dict(GOOD_BAR, stock_id=66),             # symbol as a number
    dict(GOOD_BAR, date="2024-02-30"),       # not a real day
    dict(GOOD_BAR, date="2024/01/02"),       # wrong format
    dict(GOOD_BAR, date=None),               # null date
    {k: v for k, v in GOOD_BAR.items() if k != "stock_id"},
])
def test_bad_bars_make_the_body_malformed(spark, bad):
    p = payload_of(spark, body(GOOD_BAR, bad))
    assert not p.valid and p.bars is None


@pytest.mark.parametrize("text", [
    '{"msg": "success", "status": 200, "data": [{"date": "2024-01-02"',   # truncated
    "<html><body>503 Service Unavailable</body></html>",
    "[]",
    '{"msg": "success", "data": null}',
    '{"msg": "success", "data": {"date": "2024-01-02"}}',
    '{"msg": "success", "data": [null]}',
    None,
])
def test_non_conforming_bodies_are_malformed(spark, text):
    assert not payload_of(spark, text).valid


def test_message_only_from_text_msg(spark):
    assert payload_of(spark, '{"msg": "Too many requests", "status": 429}').msg == "Too many requests"
    assert payload_of(spark, '{"msg": 5}').msg is None
    assert payload_of(spark, "Bad Gateway").msg is None
