"""Intermediate tables and files in the folder that the session's cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.storage import job_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that a lost executor repeats none of its work."""
    path = f"{job_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (LocalFileSystem(), path)
