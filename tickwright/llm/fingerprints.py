"""SimHash fingerprints of whole texts: one vote per word shingle on each of 64 bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
#: Shingles whose bits are counted at once; a longer text is counted in several steps.
STEP = 1 << 17


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of each run of ``width`` words, joined by single spaces; of all words where there are fewer.

    A-Z is lower-cased, and words are what stands between ASCII white space.  No words give no hashes.
    """
    words = text.lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: 1 - width - 1] + 1).tolist()] if width > 1 else [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]


def text_fingerprint(text: bytes, width: int) -> int:
    """Unsigned 64-bit fingerprint: a bit is 1 if it is set in over half of the shingle hashes; 0 without words."""
    hashes = shingle_hashes(text, width)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP):
        part = np.array(hashes[at : at + STEP], "<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """SimHash of a text column as a signed long; null texts count as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.fromiter((text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in texts), np.uint64, len(texts))
            yield pa.array(out.view(np.int64))

    return simhash(text)
