"""A set of 64-bit hashes as a bitmap of fixed size, small enough to send to every task.

A hash that is in the set is always found.  Others may be found as well, the more the fuller the bitmap is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that one row of Spark's bitmap aggregation holds.
BUCKET_BITS = 32768


def hash_bits(hashes: DataFrame, log_size: int) -> np.ndarray:
    """The only column of ``hashes``, longs, as 2**log_size bits; their number doesn't change the size."""
    name, = hashes.columns
    number = F.shiftrightunsigned(name, 64 - log_size) + 1
    buckets = hashes.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bits = np.zeros((1 << log_size) // 8, np.uint8)
    for row in buckets.toLocalIterator():
        start = (row.bucket - 1) * BUCKET_BITS // 8
        bits[start : start + BUCKET_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` may be in the set."""
    bit = (hashes >> np.uint64(62 - len(bits).bit_length())).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
