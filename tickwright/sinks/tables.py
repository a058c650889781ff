"""Catalog tables under one shared folder: create, append, replace, upsert.

A ``TableSpace`` is a catalog database whose files live in a folder every
executor can reach.  Tables are Parquet; day-partitioned tables are written
with dynamic partition overwrite, so an upsert rewrites only the days it
touches and leaves every other partition's files alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.operators.merge import upsert_merge
from tickwright.storage import as_uri, job_folder, write_tasks

# Table property of tables whose reads must bound the partition day.
MUST_BOUND = "tickwright.must_bound"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class RequiredColumnError(ValueError):
    """A load was refused because required or key columns hold nulls."""


class TableSpace:
    """A catalog database of Parquet tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name or f"tw_{hashlib.sha1(self.folder.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.folder}'")

    def full(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def location(self, table: str) -> str:
        """Folder holding the files of ``table``."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full(table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.name}.{table}") if c.isPartition]

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.name)]

    def read(self, table: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
        """The rows of ``table``; with bounds, those whose partition day is in [start, end].

        A table created with ``must_bound`` refuses a read without a bound.
        """
        rows = self.spark.table(self.full(table))
        bound = [r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.full(table)}").collect() if r.key == MUST_BOUND]
        if not bound and start is None and end is None:
            return rows
        return bounded_scan(rows, self.partition_columns(table)[0], start, end)

    def create_if_absent(self, table: str, schema: T.StructType,
                         partition_by: Sequence[str] = (), must_bound: bool = False) -> bool:
        """Create ``table`` from ``schema`` unless it exists; True when it was created empty.

        With ``must_bound`` every later read must bound the partition day.

        When the catalog has lost the table but its files remain (a job
        resumed in a new session), the files are attached again, partitions
        included, and False is returned.  Other errors propagate.
        """
        if self.exists(table):
            self.finish_writes(table)
            return False
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        marked = f" TBLPROPERTIES ('{MUST_BOUND}' = 'true')" if must_bound else ""
        ddl = f"CREATE TABLE IF NOT EXISTS {self.full(table)} ({_ddl(schema)}) USING parquet{parts}{marked}"
        try:
            self.spark.sql(ddl)
            return True
        except PySparkException as e:
            if e.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
        self.spark.sql(f"{ddl} LOCATION '{self.folder}/{table}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.name}.{table}")
        self.finish_writes(table)
        return False

    def create_filled(self, table: str, rows: DataFrame, schema: T.StructType, partition_by: Sequence[str] = ()) -> bool:
        """Create ``table`` holding ``rows`` unless it exists; True when it was created.

        The files are complete before the table is published.  A fill that was stopped has left no success
        marker, so the next call fills again.
        """
        if self.exists(table):
            self.finish_writes(table)
            return False
        system, root = FileSystem.from_uri(as_uri(f"{self.folder}/{table}/_SUCCESS"))
        if system.get_file_info(root).type != FileType.NotFound:
            return self.create_if_absent(table, schema, partition_by)
        balanced = rows.repartitionByRange(write_tasks(self.spark), *partition_by, rows.columns[0]) if partition_by else rows
        self.replace(table, balanced, schema, partition_by)
        return True

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, keeping duplicates; columns are matched by name."""
        cols = self.spark.table(self.full(table)).columns
        df.select(*cols).write.insertInto(self.full(table))

    def replace(self, table: str, df: DataFrame, schema: T.StructType | None = None,
                partition_by: Sequence[str] = ()) -> None:
        """Drop ``table`` and recreate it from ``schema`` (default: the rows' own schema) holding ``df``.

        The new files overwrite the table's folder, so nothing of the old
        table -- rows or columns -- survives.  The rows of an existing table are
        computed and stored elsewhere first: they may be derived from the old
        table, and a failure in computing them leaves it as it was.
        """
        schema = schema or df.schema
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        staged = f"{job_folder(self.spark, 'replacement')}/rows" if self.exists(table) else None
        if staged:
            rows.write.parquet(staged)
            rows = self.spark.read.schema(rows.schema).parquet(staged)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full(table)}")
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.folder}/{table}")
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.full(table)} ({_ddl(schema)}) USING parquet{parts} "
                       f"LOCATION '{self.folder}/{table}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.name}.{table}")
        if staged:
            system, path = FileSystem.from_uri(as_uri(staged))
            system.delete_dir(path)

    def write_balanced(self, table: str, df: DataFrame, partition: str, *within: str) -> None:
        """Append to a partitioned table with tasks balanced by a range over (partition, *within).

        A range split keeps each task's share of a large day bounded and
        writes few files per partition folder.
        """
        cols = self.spark.table(self.full(table)).columns
        balanced = df.select(*cols).repartitionByRange(write_tasks(self.spark), partition, *within)
        balanced.write.insertInto(self.full(table))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; every other partition keeps its files.

        The rows are written through the table's folder with dynamic partition
        overwrite (a per-write option); new partition folders are then registered in the catalog.
        """
        cols = self.spark.table(self.full(table)).columns
        parts = self.partition_columns(table)
        balanced = df.select(*cols).repartitionByRange(write_tasks(self.spark), *parts, *cols[:1])
        (balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.location(table)))
        self.spark.catalog.recoverPartitions(f"{self.name}.{table}")
        self.spark.sql(f"REFRESH TABLE {self.full(table)}")

    def swap_in(self, table: str, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``, which may be derived from the table, safely against a stop.

        Replacing a partition removes its old files before the new ones are in place.  The rows are therefore stored
        beside the table first and removed last, and ``finish_writes`` completes a replacement that was cut short.
        """
        staged = f"{self.folder}/_staged/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{staged}/rows")
        self.overwrite_partitions(table, self.spark.read.schema(rows.schema).parquet(f"{staged}/rows"))
        system, path = FileSystem.from_uri(as_uri(staged))
        system.delete_dir(path)

    def finish_writes(self, table: str) -> int:
        """Complete replacements of partitions that an earlier run began and did not end; returns their number.

        Rows whose storing was itself cut short are ignored: their replacement had not begun.  The stored rows are
        left in place and marked as finished, since they belong to the other run.
        """
        system, root = FileSystem.from_uri(as_uri(f"{self.folder}/_staged/{table}"))
        begun = [f.path for f in system.get_file_info(FileSelector(root, allow_not_found=True)) if f.type == FileType.Directory]
        done = 0
        for path in begun:
            whole, finished = system.get_file_info([f"{path}/rows/_SUCCESS", f"{path}/finished"])
            if whole.type == FileType.NotFound or finished.type != FileType.NotFound:
                continue
            stored = f"{self.folder}/_staged/{table}/{path.rsplit('/', 1)[-1]}/rows"
            self.overwrite_partitions(table, self.spark.read.parquet(stored))
            system.open_output_stream(f"{path}/finished").close()
            done += 1
        return done

    def upsert(self, table: str, incoming: DataFrame, keys: Sequence[str], partition: str,
               staging: str) -> None:
        """Keyed upsert of ``incoming`` (one row per key) into a table partitioned by ``partition``.

        Only the partitions named by incoming rows are read, merged and
        rewritten.  The incoming rows are landed in ``staging`` once (they are
        used three times).  An upsert that stops halfway is completed before
        the next one, so no stored row is lost and a replay changes nothing.
        """
        self.finish_writes(table)
        incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
        incoming = self.spark.read.parquet(f"{staging}/incoming")
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        if incoming.where(any_null).limit(1).count():
            raise RequiredColumnError(f"null key column among {list(keys)} in upsert batch")
        current = self.spark.table(self.full(table)).join(incoming.select(partition).distinct(), partition, "left_semi")
        self.swap_in(table, upsert_merge(current, incoming, keys))


class UnboundedReadError(ValueError):
    """A read of a day-partitioned table named no bound on its day column."""


def bounded_scan(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows of a partitioned table with ``column`` in [start, end]; at least one bound is required.

    The bounds become partition filters, so only the days in range are listed and read.
    """
    if start is None and end is None:
        raise UnboundedReadError(f"a read of this table must bound {column!r}")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return df.where(cond)
