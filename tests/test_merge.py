"""Last-write-wins selection and the keyed upsert."""

import datetime as dt

import pytest

from tickwright.operators.merge import latest_per_key
from tickwright.schemas import PRICE_POINT_SCHEMA
from tickwright.sinks.tables import RequiredColumnError, TableSpace

D = dt.date(2025, 6, 25)
D2 = dt.date(2025, 6, 26)


def points(spark, rows):
    return spark.createDataFrame(rows, "stock_id string, date date, price double, seq long")


def table_rows(space):
    return sorted((r.stock_id, r.date, r.price) for r in space.read("p").collect())


def test_five_updates_of_one_key_leave_the_last(spark):
    df = points(spark, [("2330", D, 1000.0 + i, i) for i in [3, 0, 4, 1, 2]])
    out = latest_per_key(df, ["stock_id", "date"], ["seq"]).collect()
    assert [(r.price, r.seq) for r in out] == [(1004.0, 4)]


def test_upsert_rules(spark, scratch):
    space = TableSpace(spark, f"{scratch}/tables")
    assert space.create_if_absent("p", PRICE_POINT_SCHEMA, partition_by=["date"])
    assert not space.create_if_absent("p", PRICE_POINT_SCHEMA, partition_by=["date"])
    first = points(spark, [("2330", D, 1.0, 1), ("2317", D, 2.0, 2), ("0050", D2, 3.0, 3)]).drop("seq")
    space.upsert("p", first, ["stock_id", "date"], "date", f"{scratch}/s1")
    batch = points(spark, [("2330", D, None, 4), ("2330 ", D, 7.0, 5)]).drop("seq")   # null replaces; key with a space is new
    space.upsert("p", batch, ["stock_id", "date"], "date", f"{scratch}/s2")
    expected = [("0050", D2, 3.0), ("2317", D, 2.0), ("2330", D, None), ("2330 ", D, 7.0)]
    assert table_rows(space) == sorted(expected, key=repr) or sorted(table_rows(space), key=repr) == sorted(expected, key=repr)
    space.upsert("p", batch, ["stock_id", "date"], "date", f"{scratch}/s3")       # the same batch again
    assert sorted(table_rows(space), key=repr) == sorted(expected, key=repr)
    space.upsert("p", batch.limit(0), ["stock_id", "date"], "date", f"{scratch}/s4")   # empty batch
    assert len(table_rows(space)) == 4


def test_null_key_is_refused(spark, scratch):
    space = TableSpace(spark, f"{scratch}/tables")
    space.create_if_absent("p", PRICE_POINT_SCHEMA, partition_by=["date"])
    with pytest.raises(RequiredColumnError):
        space.upsert("p", points(spark, [(None, D, 1.0, 1)]).drop("seq"), ["stock_id", "date"], "date",
                     f"{scratch}/s")


def test_untouched_partitions_keep_their_files(spark, scratch):
    import glob
    import os
    space = TableSpace(spark, f"{scratch}/tables")
    space.create_if_absent("p", PRICE_POINT_SCHEMA, partition_by=["date"])
    space.upsert("p", points(spark, [("a", D, 1.0, 1), ("a", D2, 2.0, 2)]).drop("seq"), ["stock_id", "date"],
                 "date", f"{scratch}/s1")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/tables/p/date=2025-06-26/*.parquet")}
    space.upsert("p", points(spark, [("b", D, 5.0, 3)]).drop("seq"), ["stock_id", "date"], "date", f"{scratch}/s2")
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/tables/p/date=2025-06-26/*.parquet")}
    assert before == after and before
