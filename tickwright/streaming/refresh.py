"""Streaming ingest of price requests and price corrections.

Requests (or corrections) arrive as files and are read with Structured
Streaming.  Each micro-batch is processed with ``foreachBatch`` into tables
written so that a replayed batch changes nothing:

* per-batch outputs (landed fetches, appended bars, rejects) are written to a
  ``batch_id=<n>`` partition with dynamic overwrite, so a replay rewrites the
  same partition instead of adding rows;
* keyed tables keep each row's version (fetch time, request_id, array
  position -- or ``seq`` for corrections) and a merge keeps the greater
  version, so the result is the same for any batching, arrival order, late
  rows or replays, with no watermark.

The checkpoint records which files were processed, so a restart reads only
new ones, and ``trigger(availableNow=True)`` folds missed runs into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.operators.attempts import accepted_bars, attach_finals, final_attempts, with_verdict
from tickwright.operators.merge import latest_per_key
from tickwright.plans.fetching import REJECT_COLUMNS, fetch_verdicts
from tickwright.schemas import API_KEY, API_NAMES, API_SCHEMA
from tickwright.sinks.tables import TableSpace

BAR_VERSION = ["_v_fetched_at", "_v_request_id", "_v_pos"]
SEQ_VERSION = ["_v_seq"]


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process every file available now (missed triggers run as one), then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def versioned_upsert(space: TableSpace, table: str, incoming: DataFrame, keys: list[str], partition: str,
                     version: list[str], staging: str) -> None:
    """Merge ``incoming`` into a table whose rows carry a version; per key the greatest version wins.

    A stored row without a version loses to any incoming row.  Only the
    partitions named by incoming rows are rewritten.  What an earlier call began
    and did not end is completed first.
    """
    space.finish_writes(table)
    latest_per_key(incoming, keys, version).write.mode("overwrite").parquet(f"{staging}/incoming")
    incoming = space.spark.read.parquet(f"{staging}/incoming")
    current = space.read(table).join(incoming.select(partition).distinct(), partition, "left_semi")
    space.swap_in(table, latest_per_key(current.unionByName(incoming.select(*current.columns)), keys, version))


class PriceRequestStream:
    """Fetch-and-store jobs fed by a stream of price request files.

    ``responses`` is the landed attempts table that replays the fetches.
    """

    def __init__(self, spark: SparkSession, responses: DataFrame, out: str):
        self.spark = spark
        self.responses = responses
        self.out = out
        self.space = TableSpace(spark, f"{out}/tables")

    def _landed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.out}/fetches"
        write_batch_partition(fetch_verdicts(batch, self.responses), path, batch_id)
        return self.spark.read.parquet(f"{path}/batch_id={batch_id}")

    def _rejects(self, landed: DataFrame, batch_id: int) -> None:
        rejects = landed.where(~F.col("accepted")).select(*REJECT_COLUMNS)
        write_batch_partition(rejects, f"{self.out}/rejects", batch_id)

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/rejects")

    # Incremental refresh: upsert into the keyed table.
    def start_keyed(self, stored: DataFrame) -> None:
        """Create the keyed, versioned table from ``stored`` if it does not exist yet."""
        schema = T.StructType(list(API_SCHEMA.fields) + [
            T.StructField("_v_fetched_at", T.TimestampType()), T.StructField("_v_request_id", T.LongType()),
            T.StructField("_v_pos", T.IntegerType())])
        seed = stored.select(*API_NAMES, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[10:]])
        self.space.create_filled("keyed_prices", seed, schema, partition_by=["date"])

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = self._landed(batch, batch_id)
        self._rejects(landed, batch_id)
        bars = accepted_bars(landed).select(
            *API_NAMES, F.col("fetched_at").alias("_v_fetched_at"), F.col("request_id").alias("_v_request_id"),
            F.col("pos").alias("_v_pos"))
        versioned_upsert(self.space, "keyed_prices", bars, API_KEY, "date", BAR_VERSION,
                         f"{self.out}/staging/{batch_id}")

    def keyed(self) -> DataFrame:
        return self.space.read("keyed_prices").select(*API_NAMES)

    # Scheduled append: every accepted bar once per batch.
    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = self._landed(batch, batch_id)
        self._rejects(landed, batch_id)
        write_batch_partition(accepted_bars(landed).select(*API_NAMES), f"{self.out}/appended", batch_id)

    def appended(self) -> DataFrame:
        return self.spark.read.schema(API_SCHEMA).parquet(f"{self.out}/appended").select(*API_NAMES)

    # Reject log only.
    def reject_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._rejects(self._landed(batch, batch_id), batch_id)


def running_symbol_counts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Streaming count of accepted bars per symbol.

    The final attempt of every request is resolved from the static landed
    attempts and joined to the request stream; the per-symbol counts live in
    the checkpointed state store, so a restart neither loses nor repeats a batch.
    """
    finals = final_attempts(responses)
    bars = accepted_bars(with_verdict(attach_finals(requests, finals)))
    return bars.groupBy("stock_id").agg(F.count(F.lit(1)).alias("cnt"))


def point_upsert_batch(space: TableSpace, table: str, staging: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that merges price corrections; the largest ``seq`` per key wins."""
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("stock_id", "date", "price", F.col("seq").alias("_v_seq"))
        versioned_upsert(space, table, rows, ["stock_id", "date"], "date", SEQ_VERSION, f"{staging}/{batch_id}")
    return process
