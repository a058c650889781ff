"""Training sequences of neighbouring documents: sort by a space-filling curve, then fill one after another."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwright.llm.curve import CurveKeys
from tickwright.llm.encoding import encoder
from tickwright.llm.shared import saved
from tickwright.storage import write_tasks

#: Documents whose curve keys are found at once.
ROWS = 512
PIECE = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@lru_cache(maxsize=4)
def _curve(vocabulary_size: int) -> CurveKeys:
    return CurveKeys(vocabulary_size)


class Packer:
    """Lays documents end to end and cuts the line into full sequences; the open end becomes powers of two."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.held: list[tuple[int | None, int, np.ndarray, int]] = []
        self.room = length

    def add(self, name: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> Iterator[tuple]:
        """Take up a document, or the part of it from ``start``; yields the pieces of sequences that get full."""
        total, at = total or len(ids), 0
        while at < len(ids):
            part = ids[at : at + self.room]
            self.held.append((name, start + at, part, total))
            at += len(part)
            self.room -= len(part)
            if not self.room:
                yield from self._close()

    def _close(self) -> Iterator[tuple]:
        offset = 0
        for name, start, ids, total in self.held:
            yield name, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False)), total, self.sequence, offset
            offset += len(ids)
        self.sequence, self.held, self.room = self.sequence + 1, [], self.length

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences of falling powers of two, which need no padding."""
        rest, self.held = self.held, []
        left = sum(len(piece[2]) for piece in rest)
        self.room = 1 << max(0, left.bit_length() - 1)
        for name, start, ids, total in rest:
            at = 0
            while at < len(ids):
                take = min(self.room, len(ids) - at)
                left -= take
                yield from self.add(name, ids[at : at + take], start + at, total)
                if not self.held:
                    self.room = 1 << max(0, left.bit_length() - 1)
                at += take


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` token ids, neighbours in content next to each other.

    Each document is its token ids and then ``end_id``.  Its hashed token counts are projected to a few
    dimensions, and documents are range-sorted by their place on a Hilbert curve there; copies lie side by side,
    and ties are broken by id, so a large group of copies is dealt to several tasks.  Each task fills its
    sequences gaplessly.  Its last, open sequence is cut into powers of two, so nothing is padded.

    Returns a row per piece: the id, the ids of its document before it, its length, the CRC-32 of its ids, the
    document's length, and its sequence and place there.  Sequence ids are unique and rise along the curve.
    Null and empty texts are ``end_id`` alone; repeated rows are all packed.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    spark = docs.sparkSession
    wide = encoder(tokenizer).vocabulary_size > 1 << 16 or end_id >= 1 << 16
    kind = "<u4" if wide else "<u2"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        curve = _curve(encode.vocabulary_size)

        def rows(names: list, vectors: list, ids: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(curve.keys(np.array(vectors))), pa.array(ids, pa.binary())],
                                              names=["id", "place", "ids"])

        for batch in batches:
            names, vectors, packed = [], [], []
            for name, ids in zip(batch[0].to_pylist(), encode.documents(batch[1]), strict=True):
                names.append(name)
                vectors.append(curve.vector(ids))
                packed.append(np.append(ids, end_id).astype(kind).tobytes())
                if len(names) == ROWS:
                    yield rows(names, vectors, packed)
                    names, vectors, packed = [], [], []
            if names:
                yield rows(names, vectors, packed)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces = [piece for name, ids in zip(batch[0].to_pylist(), batch[1]) for piece in packer.add(name, np.frombuffer(ids.as_buffer(), kind).astype(np.uint32))]
            yield _pieces(pieces, schema.names)
        yield _pieces(list(packer.finish()), schema.names)

    schema = StructType([StructField(c, LongType()) for c in (id_column, *PIECE)])
    placed = saved(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
                   .mapInArrow(encode, "id long, place long, ids binary"), "encoded_documents")
    along = placed.repartitionByRange(write_tasks(spark), "place", "id").sortWithinPartitions("place", "id")
    return along.select("id", "ids").mapInArrow(fill, schema)


def _pieces(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
