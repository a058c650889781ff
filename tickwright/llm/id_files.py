"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds blocks of ``BLOCK`` ids (the last may be shorter), each starting on a whole byte, then an index:
the byte offset of each block and, per document, its id and where its token ids end.  Any run of ids can be
read by unpacking only the blocks it touches.

    magic | block | block | ... | index (Arrow IPC) | length of the index, 8 bytes | magic
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwright.llm.encoding import encoder
from tickwright.llm.shared import file_system
from tickwright.storage import job_folder, write_tasks

MAGIC = b"TOKENID1"
BLOCK = 1 << 16
#: Ids that a reader holds at once, more only for a document that is longer.
READ_IDS = 1 << 22


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as one stream of ``bits``-wide little-endian numbers, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return spread @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class IdWriter:
    """Writes documents one after another; holds less than one block of ids besides the document."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.held: list[np.ndarray] = []
        self.held_ids = self.n_ids = 0
        self.names: list[int | None] = []
        self.ends: list[int] = []
        self.offsets: list[int] = []
        self.at = sink.write(MAGIC) or len(MAGIC)

    def add(self, name: int | None, *ids: np.ndarray) -> None:
        self.held += ids
        self.held_ids += (added := sum(map(len, ids)))
        self.n_ids += added
        self.names.append(name)
        self.ends.append(self.n_ids)
        if self.held_ids >= BLOCK:
            self._flush(BLOCK)

    def _flush(self, least: int) -> None:
        ids, at = np.concatenate(self.held or [np.zeros(0, np.uint32)]), 0
        while len(ids) - at >= max(least, 1):
            data = pack(ids[at : at + BLOCK], self.bits)
            self.offsets.append(self.at)
            self.sink.write(data)
            self.at, at = self.at + len(data), at + BLOCK
        self.held = [ids[at:]]
        self.held_ids = len(self.held[0])

    def close(self) -> None:
        self._flush(1)
        index = pa.record_batch({"offsets": pa.array([self.offsets], pa.list_(pa.int64())),
                                 "names": pa.array([self.names], pa.list_(pa.int64())),
                                 "ends": pa.array([self.ends], pa.list_(pa.int64())), "bits": pa.array([self.bits])})
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_batch(index)
        data = out.getvalue()
        self.sink.write(data)
        self.sink.write(len(data).to_bytes(8, "little") + MAGIC)


class IdReader:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = source.read_at(8 + len(MAGIC), size - 8 - len(MAGIC))
        if tail[8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        length = int.from_bytes(tail[:8], "little")
        self.index_at = size - len(tail) - length
        index = next(iter(pa.ipc.open_stream(source.read_at(length, self.index_at))))
        self.offsets, self.names, self.ends = (index[k][0].values for k in ("offsets", "names", "ends"))
        self.offsets, self.ends, self.bits = self.offsets.to_numpy(), self.ends.to_numpy(), index["bits"][0].as_py()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids number ``start`` up to ``end``; only their blocks are read."""
        if start == end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        until = self.offsets[last + 1] if last + 1 < len(self.offsets) else self.index_at
        data, base = memoryview(self.source.read_at(int(until - self.offsets[first]), int(self.offsets[first]))), self.offsets[first]
        total = int(self.ends[-1])
        blocks = [unpack(data[self.offsets[b] - base :], self.bits, min(BLOCK, total - b * BLOCK)) for b in range(first, last + 1)]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(id, number of ids before it, ids) of each document, read in long runs."""
        at = 0
        while at < len(self.ends):
            start = int(self.ends[at - 1]) if at else 0
            until = max(at + 1, int(np.searchsorted(self.ends, start + READ_IDS, "right")))
            ids, base = self.ids(start, int(self.ends[until - 1])), start
            for k in range(at, until):
                end = int(self.ends[k])
                yield self.names[k].as_py(), start, ids[start - base : end - base]
                start = end
            at = until


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text",
              folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending order of their ids.

    Returns the list of files: (part, file, n_docs, n_ids), in the order of the documents.  Each task writes a
    file of its own name, and only files of tasks that ended well are listed, so tasks can be repeated.
    Null and empty texts give ``end_id`` alone; rows without an id come first; repeated rows are all written.
    """
    spark = docs.sparkSession
    folder = folder or job_folder(spark, "token_ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, writer = encoder(tokenizer), None
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        path, end = f"{base}/{uuid.uuid4().hex}.ids", np.array([end_id], np.uint32)
        bits = max(encode.vocabulary_size - 1, end_id).bit_length()
        for batch in batches:
            if writer is None:
                writer = IdWriter(sink := system.open_output_stream(path), bits)
            for name, ids in zip(batch[0].to_pylist(), encode.documents(batch[1]), strict=True):
                writer.add(name, ids, end)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [path],
                                              "n_docs": [len(writer.names)], "n_ids": [writer.n_ids]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(write_tasks(spark), "id", F.xxhash64("text")).sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "part long, file string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files").orderBy("part")


def read_ids(files: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, the ids of all documents before it, their number and their CRC-32.

    ``files`` is what ``write_ids`` returned; only this list, one row per file, passes through the driver.
    """
    spark = files.sparkSession
    listed = files.orderBy("part").collect()
    starts = [0, *accumulate(f.n_ids for f in listed)]
    names = [id_column, "start", "n_tokens", "ids_crc32"]
    schema = StructType([StructField(c, LongType()) for c in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(folder)
        for batch in batches:
            for path, base in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                with system.open_input_file(path) as source:
                    rows = []
                    for name, start, ids in IdReader(source).documents():
                        rows.append((name, base + start, len(ids), zlib.crc32(ids.astype("<u4", copy=False))))
                        if len(rows) == 10_000:
                            yield _batch(rows, names)
                            rows = []
                    yield _batch(rows, names)

    where = spark.createDataFrame([(f.file, start) for f, start in zip(listed, starts)], "file string, start long")
    return where.mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
