"""Streaming jobs give the batch result whatever the batching, arrival order or restarts."""

import pytest
from pyspark.sql import functions as F

from tickwright.plans import fetching, ingest
from tickwright.streaming import jobs


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_requests(spark, sf001, tmp_path_factory):
    """The request table cut into five files, written in an order unrelated to time."""
    root = str(tmp_path_factory.mktemp("requests"))
    reqs = spark.read.parquet(f"{sf001}/price_requests.parquet")
    parts = reqs.withColumn("_part", F.pmod(F.col("request_id") * 7, F.lit(5)))
    for p in [3, 1, 4, 0, 2]:
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{root}/incoming/part{p}")
    return root


def copy_first(spark, root, n, target):
    """Publish the first ``n`` request files into the stream folder."""
    import shutil
    import glob
    files = sorted(glob.glob(f"{root}/incoming/part*/*.parquet"))
    for i, f in enumerate(files[:n]):
        shutil.copy(f, f"{target}/req{i}.parquet")


def test_incremental_refresh_restart_equals_batch_upsert(spark, sf001, split_requests, scratch):
    import os
    stream_dir = f"{scratch}/arriving"
    os.makedirs(stream_dir)
    out = f"{scratch}/job"
    copy_first(spark, split_requests, 2, stream_dir)
    jobs.incremental_refresh(spark, sf001, max_files=1, out=out, source=stream_dir)
    copy_first(spark, split_requests, 5, stream_dir)
    final = jobs.incremental_refresh(spark, sf001, max_files=2, out=out, source=stream_dir)
    expected = ingest.ingest_prices_upsert(spark, sf001)
    assert sorted_rows(final) == sorted_rows(expected)
    assert final.groupBy("stock_id", "date").count().where("count > 1").count() == 0


def test_scheduled_append_and_reject_log_and_counts(spark, sf001, split_requests, scratch):
    import os
    stream_dir = f"{scratch}/arriving"
    os.makedirs(stream_dir)
    copy_first(spark, split_requests, 5, stream_dir)
    appended = jobs.scheduled_append_refresh(spark, sf001, max_files=2, source=stream_dir)
    assert sorted_rows(appended) == sorted_rows(fetching.ingest_prices_preview(spark, sf001))
    log = jobs.streaming_reject_log(spark, sf001, max_files=1, source=stream_dir)
    split = fetching.status_split(spark, sf001).where(~F.col("accepted")).select("request_id", "reason", "status", "msg")
    assert sorted_rows(log) == sorted_rows(split)
    out = f"{scratch}/counts"
    jobs.streaming_symbol_counts(spark, sf001, max_files=3, out=out, source=stream_dir)
    counts = jobs.streaming_symbol_counts(spark, sf001, max_files=3, out=out, source=stream_dir)   # restart: no new files
    expected = fetching.ingest_prices_preview(spark, sf001).groupBy("stock_id").agg(F.count(F.lit(1)).alias("cnt"))
    assert sorted_rows(counts) == sorted_rows(expected)


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    from tickwright.sources.tables import read_table
    from tickwright.streaming.refresh import PriceRequestStream
    job = PriceRequestStream(spark, read_table(spark, sf001, "price_responses"), f"{scratch}/job")
    job.start_keyed(read_table(spark, sf001, "stored_prices"))
    batch = read_table(spark, sf001, "price_requests").where("request_id % 3 = 0")
    job.upsert_batch(batch, 0)
    once = sorted_rows(job.keyed())
    job.upsert_batch(batch, 0)
    assert sorted_rows(job.keyed()) == once
    assert job.rejects().count() == fetching.fetch_verdicts(batch, read_table(spark, sf001, "price_responses")).where(
        ~F.col("accepted")).count()


def test_quote_stream_in_any_order(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/quote_updates.parquet")
    # Arrival order reversed against seq, and every row delivered twice.
    ordered = feed.withColumn("_b", F.ntile(4).over(__import__("pyspark.sql").sql.Window.orderBy(F.col("seq").desc())))
    for b in range(1, 5):
        ordered.where(F.col("_b") == b).drop("_b").unionByName(feed.limit(50)).coalesce(1).write.parquet(
            f"{scratch}/feed/b{b}")
    got = jobs.streaming_quote_upsert(spark, sf001, max_files=1, source=f"{scratch}/feed/*")
    expected = ingest.upsert_price_points(spark, sf001)
    assert sorted_rows(got) == sorted_rows(expected)
