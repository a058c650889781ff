"""Headed CSV files read with a declared schema.

Symbols such as ``0050`` or ``00679D`` must stay text, so every read declares
its schema; nothing is inferred.  Multi-line quoted fields are kept whole,
quotes are doubled inside quoted fields, and a quoted empty field reads as an
empty string while an unquoted empty field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options of the CSV dialect written and read by this package.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",   # a header that names other columns fails the read
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV files with ``schema``; a malformed file fails the read."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(paths)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files in the dialect ``read_csv`` reads."""
    df.write.mode(mode).options(header="true", **WRITE_OPTIONS).csv(path)
