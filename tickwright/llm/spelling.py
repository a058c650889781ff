"""Groups spelling variants of words: each rare word is led back to the frequent word that it differs from by one edit.

Words are vectors of letter counts.  One edit changes the squared distance of two such vectors by one (a letter more)
or two (a letter replaced), so products of whole blocks of vectors, a matrix multiplication each, leave few pairs to
compare letter by letter.  Blocks hold words of one length and of equal counts in a few sets of letters, and only
neighbouring blocks meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import byte_steps
from tickwright.llm.shared import saved

#: Letters a word is made of; only A-Z is lower-cased, so a-z and the Latin-1 range remain.
LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
#: Blocks tell letters apart in so many sets: a letter belongs to the set given by its place in ALPHABET.
LETTER_SETS, BLOCK_BITS = 4, 12
#: Words of a block that one task holds as a matrix; a larger block is split.
BLOCK_WORDS = 4096
#: Words compared with such a block at once.
COMPARED_WORDS = 512
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 19


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for all words of at least ``least_length`` letters that occur at least ``least`` times in all texts."""
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for texts in byte_steps(batch.column(0)):
                for one in pc.ascii_lower(texts):
                    counts.update(word.findall(one.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield told()
                    counts.clear()
        yield told()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word, with a column for each letter of ALPHABET."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    column = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * len(ALPHABET) + column, minlength=len(words) * len(ALPHABET)).reshape(len(words), -1).astype(np.float32)


def outer_letters(words: list[str]) -> np.ndarray:
    """The first and the last three letters of each word as numbers in two columns; zeros for words under six letters."""
    whole = [w.encode("latin-1") if len(w) >= 6 else bytes(6) for w in words]
    codes = np.frombuffer(b"".join(w[:3] + w[-3:] for w in whole), np.uint8).reshape(-1, 2, 3)
    return codes.astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter leads from ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def _block(word: Column) -> Column:
    """A number for the counts of letters of each set: one letter more of set i adds 1 << (BLOCK_BITS * i)."""
    members = ["".join(ALPHABET[i::LETTER_SETS]) for i in range(LETTER_SETS)]
    counts = [(F.char_length(word) - F.char_length(F.translate(word, m, ""))).cast("long") for m in members]
    return sum(c * (1 << BLOCK_BITS * i) for i, c in enumerate(counts))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two of the distinct ``words`` (word, n) that are one edit apart, in both orders."""
    one_more = [1 << BLOCK_BITS * i for i in range(LETTER_SETS)]
    replaced = [more - less for i, more in enumerate(one_more) for less in one_more[:i]]
    home = saved(words.select("word", "n", _block(F.col("word")).alias("block")), "blocked_words")
    sizes = home.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    residents = home.join(sizes, "block").select("block", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(0).alias("visit"), "word", "n")
    # A word meets those of its own block (visit 1), and visits one of any two blocks that an edit links (visit 2).
    visits = F.array(*(F.struct((F.col("block") + step).alias("block"), F.lit(2 if step else 1).alias("visit")) for step in [0, *one_more, *replaced]))
    going = home.select("word", "n", F.inline(visits))
    visitors = going.join(sizes, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "visit", "word", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, names, numbers, vectors, outer = None, [], [], None, None
        for batch in batches:
            word, n = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            key = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("block", "part", "visit")])
            changes = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            cuts = sorted({0, *changes.tolist(), *range(0, len(word), COMPARED_WORDS), len(word)})
            counts, ends, out = letter_counts(word), outer_letters(word), []
            for a, b in ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b):
                block, part, visit = key[:, a].tolist()
                if (block, part) != place:
                    place, names, numbers, vectors, outer = (block, part), [], [], counts[:0], ends[:0]
                if not visit:
                    names, numbers = names + word[a:b], numbers + n[a:b]
                    vectors, outer = np.concatenate([vectors, counts[a:b]]), np.concatenate([outer, ends[a:b]])
                    continue
                guests = counts[a:b]
                apart = (guests**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)[None, :] - 2 * guests @ vectors.T
                g, r = np.nonzero((apart <= 2) & (apart > 0))
                # One edit leaves the first or the last three of six letters alone.
                likely = (ends[a + g] == outer[r]).any(axis=1) | (ends[a + g, 0] == 0) | (outer[r, 0] == 0)
                for g, r in zip(g[likely].tolist(), r[likely].tolist()):
                    x, y = word[a + g], names[r]
                    if (visit == 2 or x < y) and one_edit(x, y):   # words of one block meet twice and count once
                        out += [(x, n[a + g], y, numbers[r]), (y, numbers[r], x, n[a + g])]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2)], ["word", "n", "near", "near_n"])

    rows = residents.union(visitors).repartition("block", "part").sortWithinPartitions("block", "part", "visit")
    return rows.mapInArrow(compare, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following the forms from each word ends.

    Each step doubles the distance that is followed.  A form is several times as frequent as its word, so the
    longest chain, and with it the number of steps, grows far slower than the words.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "forms")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, text: str = "text", least_length: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` with enough letters that occurs often enough.

    ``form`` is the most frequent word one edit away, if it is at least ``times`` as frequent as the word; ties go to the
    first in code-point order.  ``root`` is where following the forms ends.  Null and empty texts have no words, and
    repeated rows count again.
    """
    words = saved(word_counts(docs, text, least_length, least), "word_counts")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = F.col("best.near_n") >= times * F.col("n")
    formed = saved(near.select("word", "n_near", F.when(fits, F.col("best.near")).alias("form"), F.when(fits, F.col("best.near_n")).alias("form_n")), "near_words")
    roots = last_forms(formed.where("form is not null"))
    return words.join(formed, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
