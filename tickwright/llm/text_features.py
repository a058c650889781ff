"""Numbers that describe how a text is written, for all texts of an Arrow array at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwright.llm.arrow_text import byte_steps, split_words, text_bytes

NAMES = ("log_words", "capitals", "symbols", "bars", "exclamations", "digits", "same_as_last_word", "distinct_words", "log_word_bytes", "line_breaks")
CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&<>", "bars": b"|", "exclamations": b"!", "digits": b"0123456789", "line_breaks": b"\n"}

def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that end at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)


def _step(texts: pa.Array) -> np.ndarray:
    whole, ends = text_bytes(texts)
    sizes = np.diff(ends, prepend=0)
    share = {}
    for name, members in CLASSES.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        share[name] = _sums(table[whole], ends) / np.maximum(sizes, 1)
    words, word_ends = split_words(texts)
    coded = pc.utf8_lower(words).dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    count = np.diff(word_ends, prepend=0)
    row = np.repeat(np.arange(len(texts)), count)
    again = np.concatenate([[False], (word[1:] == word[:-1]) & (row[1:] == row[:-1])])[: len(word)]
    distinct = np.bincount(np.unique(row * (len(coded.dictionary) + 1) + word) // (len(coded.dictionary) + 1), minlength=len(texts))
    share |= {"log_words": np.log1p(count), "same_as_last_word": _sums(again, word_ends) / np.maximum(count, 1),
              "distinct_words": distinct / np.maximum(count, 1), "log_word_bytes": np.log1p(sizes / np.maximum(count, 1))}
    return np.stack([share[name] for name in NAMES], axis=1).astype(np.float32)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of NAMES per text; null texts count as empty."""
    return np.concatenate([_step(part) for part in byte_steps(texts)] or [np.zeros((0, len(NAMES)), np.float32)])
