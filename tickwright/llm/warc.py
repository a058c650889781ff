"""WARC archives with an index: records are found by offset and read in long, sorted runs.

Each record is a gzip member of its own, as in ``.warc.gz`` files of web crawls, and other tools can read it.
A page whose payload another page already has is written as a revisit record that refers to that page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.shared import file_system
from tickwright.storage import job_folder, write_tasks

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
READ = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes between wanted records that are read rather than skipped, and the most bytes of one read of several records.
GAP, RUN = 64 << 10, 8 << 20
#: Records in one Arrow batch, and their payload bytes from which a batch is closed earlier.
ROWS, ROW_BYTES = 1000, 8 << 20


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header and leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    if url is not None:
        # A line break would end the header line, so it is written as in an address.
        head.append(f"WARC-Target-URI: {url.replace('%', '%25') .replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> tuple:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to) of one compressed record.

    A response's digest is computed from the payload read and must equal the stored one.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    url = fields.get("WARC-Target-URI")
    url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    page = _page_of(fields["WARC-Record-ID"])
    if kind == "revisit":
        return page, url, None, int(http.rpartition(b"Content-Length: ")[2]), digest, kind, _page_of(fields["WARC-Refers-To"])
    if (found := base64.b32encode(hashlib.sha1(payload).digest()).decode()) != digest:
        raise ValueError(f"page {page}: payload digest {found}, stored {digest}")
    return page, url, payload, len(payload), found, kind, None


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of (page_id, url, html) and return the index of all records.

    Of equal payloads of at least ``least_bytes`` bytes, that with the smallest page_id is written whole and the
    others refer to it; smaller ones are all written whole.  Null html is an empty payload.  Rows without a
    page_id have an id only where they revisit another page; repeated rows are all written.  Each task writes an
    archive of its own name, and only those of tasks that ended well are in the index.
    """
    spark = pages.sparkSession
    folder = folder or job_folder(spark, "archives")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
                        ).withColumn("sha1", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    # Only digests and ids are needed to find a payload's first page; the join's large partitions are split by adaptive execution.
    decided = rows.join(first, "sha1", "left").select("page_id", "url", "payload", "sha1", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        path, sink, at = f"{base}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            sink = sink or system.open_output_stream(path, compression=None)
            index = []
            for page, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page, url, payload, digest, refers_to, date)
                sink.write(data)
                index.append((page, url, digest, "response" if refers_to is None else "revisit", path, at, len(data)))
                at += len(data)
            yield _batch(index, INDEX)
        if sink:
            sink.close()

    index = decided.mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists: all, or those a filter on url, digest or page_id has left.

    Records are sorted by file and offset, and neighbours are fetched with one read.
    """
    wanted = index.select("file", "offset", "length").repartitionByRange(write_tasks(index.sparkSession), "file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for path, start, places in _runs(batches):
            system, name = file_system(path)
            with system.open_input_file(name) as source:
                data = memoryview(source.read_at(places[-1][0] + places[-1][1] - start, start))
            for offset, length in places:
                out.append(parse(data[offset - start : offset - start + length]))
                held += len(out[-1][2] or b"")
                if len(out) == ROWS or held >= ROW_BYTES:
                    yield _batch(out, READ)
                    out, held = [], 0
        if out:
            yield _batch(out, READ)

    return wanted.sortWithinPartitions("file", "offset").mapInArrow(read, READ)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """(file, first byte, [(offset, length)]) of neighbouring records that one read fetches."""
    path, start, end, places = None, 0, 0, []
    for batch in batches:
        for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if places and (name != path or offset - end > GAP or offset + length - start > RUN):
                yield path, start, places
                places = []
            if not places:
                path, start = name, offset
            places.append((offset, length))
            end = offset + length
    if places:
        yield path, start, places


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))
