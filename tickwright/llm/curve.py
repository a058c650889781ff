"""Positions of documents along a Hilbert curve through a few dimensions of their hashed token counts."""

from __future__ import annotations

import numpy as np

BUCKETS = 1024
DIMENSIONS = 4
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of each row of grid coordinates below 2**bits.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the turns of each level from the
    top bit down, Gray-encode, and interleave the bits; all rows go through each step together.
    """
    x = points.astype(np.uint64).T.copy()
    n, one = len(x), np.uint64(1)
    for level in range(bits - 1, 0, -1):
        top = np.uint64(level)
        low = (one << top) - one
        for i in range(n):
            turned = (x[i] >> top) & one == one
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & low).astype(np.uint64)
            x[0] ^= np.where(turned, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(level)) & one == one, (one << np.uint64(level)) - one, np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << one) | ((x[i] >> np.uint64(level)) & one)
    return key


class CurveKeys:
    """Hashes token counts into buckets, projects the unit vector to a few dimensions, and finds the curve key."""

    def __init__(self, vocabulary_size: int, seed: int = 7):
        numbers = np.random.default_rng(seed)
        self.bucket = numbers.integers(0, BUCKETS, vocabulary_size)
        self.projection = numbers.standard_normal((BUCKETS, DIMENSIONS))

    def vector(self, ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(self.bucket[ids], minlength=BUCKETS).astype(np.float64)
        return counts @ self.projection / (np.linalg.norm(counts) or 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Signed longs; each coordinate, about normal, is spread evenly over the grid first."""
        spread = 1 / (1 + np.exp(-1.702 * vectors))
        return hilbert_keys((spread * ((1 << BITS) - 1)).astype(np.uint64), BITS).astype(np.int64)
