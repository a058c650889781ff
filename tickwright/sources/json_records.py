"""JSON-lines files of price records: one object per line, one column per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_records(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write each row as one JSON object per line; null values are left out of the object."""
    (df.repartition(files) if files else df).write.mode("overwrite").json(path)


def read_json_records(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON-lines files with ``schema``; a missing or null key reads as null, a bad line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)
