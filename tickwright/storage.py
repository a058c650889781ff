"""Where jobs write their tables.

Jobs that store data (appends, upserts, exports, landed responses) write
under one shared root that every executor can reach.  The root comes from the
session: ``spark.checkpoint.dir`` when the cluster names one, else the
catalog warehouse directory.  Nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder named by the session for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return f"{storage_root(spark)}/tickwright/{job}/{run_id or uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder for copies that only one run needs; it is removed when the run ends, also by an error."""
    folder = job_folder(spark, job)
    try:
        yield folder
    finally:
        system, path = FileSystem.from_uri(as_uri(folder))
        if system.get_file_info(path).type != FileType.NotFound:
            system.delete_dir(path)


def write_tasks(spark: SparkSession) -> int:
    """Number of tasks for a partitioned write: the session's shuffle partition count.

    Partitioned writes name this count explicitly so adaptive execution does
    not fold a small write into one task that opens every partition's file in
    turn; on a cluster the setting is sized for the data.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def as_uri(path: str) -> str:
    """A path as the URI that file system libraries outside Spark expect."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" not in path:
        return "file://" + path
    return path
