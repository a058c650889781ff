"""Small helpers for columns of text in Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def byte_steps(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about equal bytes; nulls become empty texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, without a copy, and where each text ends."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends[1:] - ends[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space one after another, and where each text's words end."""
    words = pc.ascii_split_whitespace(texts)
    ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    flat = words.flatten()
    visible = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)   # white space at either end leaves an empty word
    return flat.filter(pa.array(visible)), np.concatenate([[0], np.cumsum(visible)])[ends]
