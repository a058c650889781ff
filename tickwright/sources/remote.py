"""Stage remote files once into a shared folder, then read them with Spark.

Each address is downloaded by one Spark task, streamed in chunks into the
shared staging folder (any filesystem PyArrow can open: local, HDFS, S3,
GCS), so workers never read from the remote host and a task retry simply
downloads its one file again.  A download that fails raises and fails the job
rather than loading part of the input.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tickwright.storage import as_uri

CHUNK_BYTES = 1 << 20
TIMEOUT_SECONDS = 60.0


def _stage_partition(staging: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(staging)
        for pdf in batches:
            out = []
            for idx, url in zip(pdf["idx"], pdf["url"]):
                name = f"{int(idx):06d}.csv"
                target, size = f"{root}/{name}", 0
                with (urllib.request.urlopen(url, timeout=timeout) as src,
                      filesystem.open_output_stream(f"{target}.part") as dst):
                    announced = src.headers.get("Content-Length")
                    while True:
                        chunk = src.read(CHUNK_BYTES)
                        if not chunk:
                            break
                        dst.write(chunk)
                        size += len(chunk)
                if announced is not None and int(announced) != size:
                    raise OSError(f"{url}: {size} of {announced} bytes arrived")
                filesystem.move(f"{target}.part", target)
                out.append((int(idx), url, name, size))
            yield pd.DataFrame(out, columns=["idx", "url", "name", "bytes"])
    return run


def stage_files(urls: DataFrame, staging: str, timeout: float = TIMEOUT_SECONDS,
                tasks: int | None = None) -> DataFrame:
    """Download every ``url`` of ``urls`` (columns ``idx``, ``url``) into ``staging``.

    Returns the lazy manifest (one row per staged file); an action on it runs
    the downloads.  ``tasks`` bounds the parallel downloads (default: one
    task per address up to 1024).
    """
    from pyarrow import fs

    uri = as_uri(staging)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root, recursive=True)
    n = tasks or max(1, min(urls.count(), 1024))
    return urls.select("idx", "url").repartition(n, "idx").mapInPandas(
        _stage_partition(uri, timeout), "idx long, url string, name string, bytes long")


def read_remote_csv(spark: SparkSession, urls: DataFrame, schema, staging: str,
                    timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Stage each remote CSV once in ``staging`` (manifest beside it), then read exactly these with ``schema``."""
    from tickwright.sources.csv_files import read_csv

    stage_files(urls, staging, timeout).write.mode("overwrite").parquet(f"{staging}_manifest")
    staged = spark.read.parquet(f"{staging}_manifest").orderBy("idx").select("name").collect()
    if not staged:
        return spark.createDataFrame([], schema)
    return read_csv(spark, [f"{staging}/{row.name}" for row in staged], schema)
