"""Backfill runs into one lasting table, also after a stop halfway."""

import datetime as dt
import glob
import shutil

import pytest

from tickwright.plans import backfill
from tickwright.plans.backfill import backfill_runs
from tickwright.plans.ingest import KEYED_PRICE_TABLE, ingest_prices_upsert
from tickwright.schemas import PRICE_POINT_SCHEMA
from tickwright.sinks.tables import TableSpace
from tickwright.streaming.refresh import versioned_upsert

D1, D2 = dt.date(2025, 6, 25), dt.date(2025, 6, 26)


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("kind", ["batch", "stream"])
def test_a_stop_while_a_day_is_replaced_loses_no_row(spark, scratch, monkeypatch, kind):
    rows = lambda *r: spark.createDataFrame(list(r), "stock_id string, date date, price double")
    space = TableSpace(spark, f"{scratch}/tables")
    space.create_filled("p", rows(("a", D1, 1.0), ("b", D1, 2.0), ("c", D2, 3.0)), PRICE_POINT_SCHEMA, partition_by=["date"])
    update = rows(("a", D1, 9.0))

    def upsert():
        if kind == "batch":
            space.upsert("p", update, ["stock_id", "date"], "date", f"{scratch}/staging")
        else:
            versioned_upsert(space, "p", update, ["stock_id", "date"], "date", ["price"], f"{scratch}/staging")

    def stopped(self, table, df):
        shutil.rmtree(f"{scratch}/tables/p/date={D1}")   # the old files are gone, the new ones not yet there
        raise Stopped

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(TableSpace, "overwrite_partitions", stopped)
        upsert()
    want = [("a", 9.0), ("b", 2.0), ("c", 3.0)]
    for _ in range(2):   # the replay, and a replay of a batch that was complete
        upsert()
        assert sorted((r.stock_id, r.price) for r in space.read("p").collect()) == want


def test_runs_share_one_table_and_leave_only_results(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    log = [tuple(r) for r in backfill_runs(spark, folder, out=scratch).orderBy("run").collect()]
    once = {tuple(r) for r in ingest_prices_upsert(spark, folder).collect()}
    table = lambda: {tuple(r) for r in TableSpace(spark, f"{scratch}/tables").read(KEYED_PRICE_TABLE).select(*columns).collect()}
    columns = ingest_prices_upsert(spark, folder).columns
    assert table() == once and log[-1][-1] == len(once)
    assert [run for run, *_ in log] == [1, 2, 3]
    for before, after in zip(log, log[1:]):
        assert before[6] + after[3] == after[6]
    assert sorted(p.rsplit("/", 1)[-1] for p in glob.glob(f"{scratch}/*")) == ["log", "rejects", "tables"]
    assert not glob.glob(f"{scratch}/tables/_staged/*/*")


def test_a_repeated_run_changes_no_row(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    job = backfill.PriceBackfill(spark, scratch, read("price_responses"), read("stored_prices"))
    job.run(1, read("price_requests"))
    first = job.log().first()
    job.run(1, read("price_requests"))
    again = job.log().first()
    assert first.new_keys > 0 and (again.new_keys, again.changed_keys, again.table_rows) == (0, 0, first.table_rows)
    assert again.replaced_keys == first.new_keys + first.replaced_keys
