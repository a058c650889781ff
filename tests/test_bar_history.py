"""Bar history operators on small bars made up for the tests, with expected values worked out by hand."""

import datetime as dt

from tickwright.operators import bar_history as H
from tickwright.schemas import API_SCHEMA

NAN = float("nan")


def day(text):
    return dt.date.fromisoformat(text)


def bars(spark, *rows):
    """Bars of (day, symbol, close, open, spread); the other values are fixed."""
    return spark.createDataFrame([(day(d), s, 100, 1000, o, 9.0, 1.0, c, x, 10) for d, s, c, o, x in rows], API_SCHEMA)


def test_month_takes_first_open_and_last_close_that_exist(spark):
    stored = bars(spark, ("2024-01-02", "A", 5.0, NAN, 0.0), ("2024-01-03", "A", 6.0, 4.0, 0.0),
                  ("2024-01-31", "A", None, 3.0, 0.0), ("2024-02-01", "A", NAN, None, 0.0))
    got = {str(r.month): (r.open, r.close, r.Trading_Volume, r.days) for r in H.monthly_bars(stored).collect()}
    assert got == {"2024-01-01": (4.0, 6.0, 300, 3), "2024-02-01": (None, None, 100, 1)}


def test_market_day_counts_no_direction_without_a_spread(spark):
    stored = bars(spark, *(("2024-01-02", s, 1.0, 1.0, x) for s, x in
                           [("A", 1.0), ("B", -1.0), ("C", 0.0), ("D", NAN), ("E", None)]))
    markets = spark.createDataFrame([(s, "twse") for s in "ABCD"], "stock_id string, market string")
    got = {r.market: tuple(r)[2:] for r in H.market_days(stored, markets).collect()}
    assert got == {"twse": (4, 1, 1, 1, 400, 4000), "default": (1, 0, 0, 0, 100, 1000)}


def test_splits_scale_earlier_bars_only(spark):
    stored = bars(spark, ("2024-01-02", "A", 200.0, 200.0, 0.0), ("2024-01-03", "A", None, 200.0, 0.0),
                  ("2024-01-04", "A", 50.0, 50.0, 0.0), ("2024-01-05", "A", 101.0, None, 0.0), ("2024-01-02", "B", 7.0, 7.0, 0.0))
    got = {(r.stock_id, r.date.day): (r.factor, r.open, r.close, r.volume) for r in H.split_adjusted(stored).collect()}
    assert got == {("A", 2): (0.5, 100.0, 100.0, 200.0), ("A", 3): (0.5, 100.0, None, 200.0), ("A", 4): (2.0, 100.0, 100.0, 50.0),
                   ("A", 5): (1.0, None, 101.0, 100.0), ("B", 2): (1.0, 7.0, 7.0, 100.0)}


def test_revisions_ignore_unchanged_fetches_also_across_hours(spark):
    # Closes fetched every 20 minutes: the value changes at fetches 0, 4 and 8 and is null once.
    closes = [1.0] * 4 + [None] * 4 + [1.0] * 3
    at = [dt.datetime(2024, 1, 3, 9, 0) + dt.timedelta(minutes=20 * i) for i in range(len(closes))]
    one = bars(spark, *(("2024-01-02", "A", c, float(i), 0.0) for i, c in enumerate(closes)))
    fetched = spark.createDataFrame([(float(i), t, i, 0) for i, t in enumerate(at)],
                                    "open double, fetched_at timestamp, request_id long, pos int")
    rows = one.join(fetched, "open").withColumn("open", one.max)
    got = [(r.version, r.valid_from, r.valid_to, r.close) for r in H.revisions(rows).orderBy("version").collect()]
    assert got == [(1, at[0], at[4], 1.0), (2, at[4], at[8], None), (3, at[8], None, 1.0)]


def test_gaps_are_filled_from_the_last_usable_line_once(spark):
    stored = bars(spark, ("2024-01-02", "A", 5.0, 5.0, 0.0))
    lines = spark.createDataFrame(
        [("f1", 1, "A", 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 0.0, day("2024-01-02")),    # stored already
         ("f1", 2, "A", 1, 1, 1, 1.0, 1.0, 1.0, 2.0, 0.0, day("2024-01-03")),
         ("f2", 1, "A", 1, 1, 1, 1.0, 1.0, 1.0, 3.0, 0.0, day("2024-01-03")),
         ("f3", 1, "A", None, 1, 1, 1.0, 1.0, 1.0, 4.0, 0.0, day("2024-01-03")),   # not usable
         ("f3", 2, "", 1, 1, 1, 1.0, 1.0, 1.0, 4.0, 0.0, day("2024-01-03"))],      # not usable
        "file_name string, line_no long, StockID string, TradeVolume long, Transaction long, TradeValue long, Open double, "
        "Max double, Min double, Close double, Change double, Date date")
    filled = H.fill_gaps(stored, lines)
    assert sorted((r.stock_id, r.date.day, r.close, r.source) for r in filled.collect()) == [("A", 2, 5.0, "stored"), ("A", 3, 3.0, "bulk")]
    assert H.fill_gaps(filled.drop("source"), lines).where("source = 'bulk'").count() == 0
