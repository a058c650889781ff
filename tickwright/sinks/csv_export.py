"""Export one CSV file per key.

Each key's rows are written by one task into the folder ``<key column>=<key>``
as a single UTF-8 file that starts with a byte-order mark and one header line.
Lines are produced in the JVM with ``to_csv`` and written as text, so the
header is written even for a key that has no rows, and quoting matches the
package's CSV dialect.  Dynamic partition overwrite replaces only the keys a
run writes; other keys keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from tickwright.storage import write_tasks

BOM = "﻿"
KEY_COLUMN = "file_key"


def export_by_key(rows: DataFrame, keys: DataFrame, key: str, order: Sequence[str],
                  columns: Sequence[str], path: str) -> None:
    """Write one CSV per value of ``keys[key]`` holding its ``rows`` in ``order``.

    ``keys`` lists every key that gets a file (a key without rows gets a
    header-only file).  ``columns`` are the file's columns, in order.
    """
    header = BOM + ",".join(columns)
    head = keys.select(F.col(key).alias(KEY_COLUMN)).distinct().select(
        KEY_COLUMN, F.lit(0).alias("_part"), *[F.lit(None).cast(rows.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order)],
        F.lit(header).alias("value"))
    body = rows.select(
        F.col(key).alias(KEY_COLUMN), F.lit(1).alias("_part"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.to_csv(F.struct(*columns), WRITE_OPTIONS).alias("value"))
    sort_cols = [KEY_COLUMN, "_part"] + [f"_o{i}" for i in range(len(order))]
    lines = head.unionByName(body, allowMissingColumns=True)
    (lines.repartition(write_tasks(rows.sparkSession), KEY_COLUMN).sortWithinPartitions(*sort_cols)
     .select(KEY_COLUMN, "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(KEY_COLUMN).text(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType, key_name: str) -> DataFrame:
    """Read exported files back: ``key_name``, ``line`` (1-based data line) and ``schema``'s columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(KEY_COLUMN, T.StringType(), True)])
    df = spark.read.schema(full).options(**READ_OPTIONS).csv(path)
    df = df.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_seq")).cast("int")
    return df.select(F.col(KEY_COLUMN).alias(key_name), line.alias("line"), *schema.names)
