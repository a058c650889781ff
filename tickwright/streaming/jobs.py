"""Streaming jobs over a folder of landed tables, each run until it has caught up.

``source`` names the folder (or glob) of arriving files, by default the
table's own file; ``out`` names the job's folder (tables, checkpoint), so a
second run with the same ``out`` resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.schemas import PRICE_POINT_SCHEMA, REQUEST_SCHEMA
from tickwright.sinks.tables import TableSpace
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder
from tickwright.streaming.open_requests import OpenRequests
from tickwright.streaming.refresh import (
    PriceRequestStream, file_stream, point_upsert_batch, run_until_caught_up, running_symbol_counts)


def table_stream_source(folder: str, name: str) -> str:
    """A one-match glob for table ``name``; a glob lets a file stream take the table's folder as its base."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _requests_stream(spark: SparkSession, folder: str, max_files: int | None, source: str | None) -> DataFrame:
    schema = read_table(spark, folder, "price_requests").schema if source is None else REQUEST_SCHEMA
    return file_stream(spark, source or table_stream_source(folder, "price_requests"), schema, max_files)


def incremental_refresh(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Upsert accepted bars of streamed requests into the keyed table that starts as the stored prices."""
    out = out or job_folder(spark, "incremental_refresh")
    job = PriceRequestStream(spark, read_table(spark, folder, "price_responses"), out)
    job.start_keyed(read_table(spark, folder, "stored_prices"))
    run_until_caught_up(_requests_stream(spark, folder, max_files, source), job.upsert_batch, f"{out}/checkpoint")
    return job.keyed()


def scheduled_append_refresh(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Append every accepted bar of streamed requests exactly once per batch."""
    out = out or job_folder(spark, "scheduled_append_refresh")
    job = PriceRequestStream(spark, read_table(spark, folder, "price_responses"), out)
    run_until_caught_up(_requests_stream(spark, folder, max_files, source), job.append_batch, f"{out}/checkpoint")
    return job.appended()


def streaming_reject_log(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Log every rejected request of the stream once, with reason, status and message."""
    out = out or job_folder(spark, "streaming_reject_log")
    job = PriceRequestStream(spark, read_table(spark, folder, "price_responses"), out)
    run_until_caught_up(_requests_stream(spark, folder, max_files, source), job.reject_batch, f"{out}/checkpoint")
    return job.rejects().select("request_id", "reason", F.col("status").cast("int").alias("status"), "msg")


def streaming_symbol_counts(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Running per-symbol counts of appended bars, kept in checkpointed streaming state."""
    out = out or job_folder(spark, "streaming_symbol_counts")
    counts = running_symbol_counts(_requests_stream(spark, folder, max_files, source),
                                   read_table(spark, folder, "price_responses"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    run_until_caught_up(counts, publish, f"{out}/checkpoint", output_mode="complete")
    return spark.read.parquet(f"{out}/counts")


def streaming_quote_upsert(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep the keyed (stock_id, date, price) table current from the streamed correction feed."""
    out = out or job_folder(spark, "streaming_quote_upsert")
    space = TableSpace(spark, f"{out}/tables")
    schema = T.StructType(list(PRICE_POINT_SCHEMA.fields) + [T.StructField("_v_seq", T.LongType())])
    space.create_if_absent("price_points", schema, partition_by=["date"])
    feed_schema = read_table(spark, folder, "quote_updates").schema
    feed = file_stream(spark, source or table_stream_source(folder, "quote_updates"), feed_schema, max_files)
    run_until_caught_up(feed, point_upsert_batch(space, "price_points", f"{out}/staging"), f"{out}/checkpoint")
    return space.read("price_points").select("stock_id", "date", "price")


def streaming_open_requests(spark: SparkSession, folder: str, limit_seconds: int = 30, max_files: int | None = None, out: str | None = None,
                            source: str | None = None, answers: str | None = None, ended: bool = True) -> DataFrame:
    """Keep streamed requests open until their answer lands, store its bars once, and give up after a time limit.

    ``answers`` names the folder (or glob) of arriving responses.  Unless ``ended``, requests without an answer stay open
    for the next run with the same ``out``.
    """
    responses = read_table(spark, folder, "price_responses")
    job = OpenRequests(spark, responses, read_table(spark, folder, "stored_prices"), out or job_folder(spark, "streaming_open_requests"), limit_seconds)
    job.run(_requests_stream(spark, folder, max_files, source),
            file_stream(spark, answers or table_stream_source(folder, "price_responses"), responses.schema, max_files))
    if ended:
        job.close_all()
    return job.outcomes()
