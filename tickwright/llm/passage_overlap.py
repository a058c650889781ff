"""Documents that hold passages of a benchmark, also cut up, edited or in another order.

Greedy string tiling: Karp-Rabin hashes of short runs of words, the seeds, are joined between documents and
benchmark items.  For each pair with common seeds the longest common passage is marked again and again, and no
word is marked twice.  The share of an item's words that are marked in the end decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import byte_steps, split_words
from tickwright.llm.shared import saved

#: Words in a seed, also the shortest passage that counts.
SEED_WORDS = 5
BASE = 0x9E3779B97F4A7C15
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…–—¿¡"
#: Seeds of the benchmark are first looked up in a bitmap of 2**BITMAP bits; its size doesn't grow with the benchmark.
BITMAP, PER_BUCKET = 24, 32768


def seeds(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For consecutive parts of ``texts``: number of words of each text; text, position and hash of each seed.

    Words are lower-cased and lose punctuation at both ends; words of punctuation only are left out.
    The hash of a run of words is a polynomial of their hashes, so all runs take a few array operations.
    """
    first = 0
    for part in byte_steps(texts):
        words, ends = split_words(part)
        coded = words.dictionary_encode()
        plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), MARKS).to_pylist()
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in plain), np.uint64, len(plain))
        value = hashes[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
        ends = np.concatenate([[0], np.cumsum(value != 0)])[ends]
        value = value[value != 0]
        counts = np.diff(ends, prepend=0)
        text = np.repeat(np.arange(len(part)), counts)
        n = max(0, len(value) - SEED_WORDS + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(SEED_WORDS):
            rolled = rolled * np.uint64(BASE) + value[k : k + n]
        inside = text[:n] == text[SEED_WORDS - 1 :][:n]
        at = np.flatnonzero(inside)
        yield counts, first + text[at], at - (ends - counts)[text[at]], rolled[at]
        first += len(part)


class _Seeds:
    """Seeds of one text in order of place, and which of them hold no marked word."""

    def __init__(self, at: np.ndarray, seed: np.ndarray):
        self.at, first = np.unique(at, return_index=True)
        self.seed, self.free = seed[first], np.ones(len(first), bool)

    def longest(self) -> int:
        """Seeds in the longest run of free neighbours."""
        places = self.at[self.free]
        return int(np.diff(np.flatnonzero(np.diff(places, prepend=-2, append=-2) != 1)).max(initial=0))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``n`` free neighbours begin, and their Karp-Rabin hashes, rolled in doubling steps."""
        count = len(self.at) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        begins = np.flatnonzero((self.at[n - 1 :] - self.at[:count] == n - 1) & (taken[n:] == taken[:count]))
        rolled, block, size, power, done = np.zeros(count, np.uint64), self.seed, 1, BASE, 0
        while True:   # block[i] is the hash of the ``size`` seeds from i on
            if n & size:
                rolled = rolled * np.uint64(power) + block[done : done + count]
                done += size
            if done == n:
                return begins, rolled[begins]
            block = block[:-size] * np.uint64(power) + block[size:]
            size, power = 2 * size, power * power % 2**64

    def mark(self, place: int, words: int) -> None:
        """Seeds that reach into these words are free no longer."""
        self.free[np.searchsorted(self.at, place - SEED_WORDS + 1) : np.searchsorted(self.at, place + words)] = False


def _common(doc: _Seeds, item: _Seeds, n: int) -> tuple[int, int] | None:
    """The first run of ``n`` free seeds of the item that the document has too, at its first place there."""
    (doc_begins, doc_hash), (item_begins, item_hash) = doc.runs(n), item.runs(n)
    for q in np.flatnonzero(np.isin(item_hash, doc_hash)):
        for p in np.flatnonzero(doc_hash == item_hash[q]):
            i, k = doc_begins[p], item_begins[q]
            if np.array_equal(doc.seed[i : i + n], item.seed[k : k + n]):
                return int(doc.at[i]), int(item.at[k])
    return None


def tiles(doc_at: np.ndarray, doc_seed: np.ndarray, item_at: np.ndarray, item_seed: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of one document and one item from the places of the seeds that both have.

    Returns (place in document, place in item, words), longest first; ties go to the earlier place in the item, then
    in the document.  Memory follows the number of seeds, not of pairs, however often a text repeats itself.
    """
    doc, item, found = _Seeds(doc_at, doc_seed), _Seeds(item_at, item_seed), []
    size = len(item_at)
    while most := min(doc.longest(), item.longest(), size):
        size, beyond, hit = most, most + 1, _common(doc, item, most)
        if not hit:   # a common run holds common runs of every shorter length, so halving finds the longest
            size, beyond = 0, most
        while beyond - size > 1:
            middle = (size + beyond) // 2
            if at := _common(doc, item, middle):
                size, hit = middle, at
            else:
                beyond = middle
        if not hit:
            break
        found.append((*hit, size + SEED_WORDS - 1))
        for text, place in zip((doc, item), hit):
            text.mark(place, found[-1][2])
    return found


def _seed_rows(rows: DataFrame, keep: np.ndarray | None = None) -> DataFrame:
    """(key, at, seed, n_words) for rows of (key, text); with a bitmap, only seeds that it may hold."""

    @F.arrow_udf("array<struct<at: int, seed: long, n_words: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts, held = [], np.zeros(len(texts), np.int64)
            for counts, text, at, seed in seeds(texts):
                if keep is not None:
                    bit = seed >> np.uint64(64 - BITMAP)
                    known = (keep[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    text, at, seed = text[known], at[known], seed[known]
                held += np.bincount(text, minlength=len(texts))
                first = sum(len(p[3]) for p in parts)
                parts.append((at, seed, counts[text - first] if len(text) else text, counts))
            at, seed, n_words = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in range(3))
            values = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(seed.astype(np.uint64).view(np.int64)), pa.array(n_words.astype(np.int32))],
                                                names=["at", "seed", "n_words"])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held)]).astype(np.int32)), values)

    return rows.select("key", F.inline(find("text")))


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """The benchmark's seeds as 2**BITMAP bits, gathered by Spark in buckets of 4 KB each."""
    number = F.shiftrightunsigned("seed", 64 - BITMAP) + 1
    buckets = item_seeds.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bits = np.zeros((1 << BITMAP) // 8, np.uint8)
    for row in buckets.collect():
        start = (row.bucket - 1) * PER_BUCKET // 8
        bits[start : start + PER_BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _tiled(shared: Column) -> Column:
    @F.arrow_udf("n_tiles int, covered int")
    def tile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            found = []
            for row in rows:
                sides = []
                for name in ("at", "item_at"):
                    places = row.values.field(name)
                    seed = np.repeat(row.values.field("seed").to_numpy().view(np.uint64), places.value_lengths().to_numpy())
                    sides += [places.flatten().to_numpy().astype(np.int64), seed]
                found.append(tiles(*sides))
            yield pa.StructArray.from_arrays([pa.array([len(t) for t in found], pa.int32()), pa.array([sum(x[2] for x in t) for t in found], pa.int32())], names=["n_tiles", "covered"])

    return tile(shared)


def _key(docs: DataFrame, id_column: str, text: str) -> Column:
    """Tells rows apart even where ids are null or repeated; rows equal in both are judged once."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, coverage, n_tiles) for each document and benchmark item (item_id, text) that it holds.

    An item is held if at least ``least_coverage`` of its words lie in common passages of SEED_WORDS words or
    more.  Null and empty texts hold nothing, and items shorter than a seed are never found.
    """
    items = saved(_seed_rows(benchmark.select(F.col("item_id").alias("key"), "text")).groupBy("key", "seed", "n_words").agg(F.collect_set("at").alias("at")), "benchmark_seeds").select(
        F.col("key").alias("item_id"), F.col("at").alias("item_at"), "seed", F.col("n_words").alias("item_words"))
    rows = docs.select(_key(docs, id_column, text).alias("key"), F.col(text).alias("text"))
    # Places of a seed stay apart for both sides: a word repeated n times in one and m times in the other gives n + m numbers, not n * m.
    hits = _seed_rows(rows, _bitmap(items)).groupBy("key", "seed").agg(F.collect_set("at").alias("at"))
    shared = hits.join(items, "seed").groupBy("key", "item_id", "item_words").agg(
        F.collect_list(F.struct("seed", "at", "item_at")).alias("seeds"), F.sum(F.size("item_at")).alias("places"))
    # A seed covers SEED_WORDS words at most, so pairs with too few seeds need no tiling.
    enough = shared.where(F.col("places") * SEED_WORDS >= least_coverage * F.col("item_words"))
    tiled = enough.select("key", "item_id", "item_words", _tiled(F.col("seeds")).alias("t"))
    return tiled.select("key", "item_id", (F.col("t.covered") / F.col("item_words")).alias("coverage"), "t.n_tiles").where(F.col("coverage") >= least_coverage)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = saved(benchmark_passages(docs, benchmark, least_coverage, id_column, text).select(
        F.col("key.id").alias("found_id"), F.col("key.text_hash").alias("found_hash")).distinct(), "benchmark_documents")
    return docs.join(found, docs[id_column].eqNullSafe(found.found_id) & (F.xxhash64(docs[text]) == found.found_hash), "left_anti")
