"""Phrases whose words stand together far more often than their parts would suggest.

Each task indexes its share of the texts and lists every phrase of up to three words with its count; counts are then
summed over all tasks.  Most phrases of three words are rare everywhere.  They are left out early: a phrase can't be
frequent unless the shorter phrases in it are, so words and pairs are counted first, as hashes, and the frequent ones
are marked in a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import byte_steps
from tickwright.llm.bitmaps import hash_bits, marked
from tickwright.llm.phrase_index import Intervals, PhraseIndex
from tickwright.llm.shared import saved

#: Marks that end a piece; no phrase reaches across one.  One of them stands for all in the word sequence.
BREAK, BREAKS = ".", "[.,;:!?\n-\r]"
#: Bytes of text in one index.
INDEX_BYTES = 20 << 20
#: Phrases that are spelled out at once.
ROWS = 1 << 16
#: Bits of the bitmap of frequent phrases, 16 MB; with more phrases it lets more rare ones through, and none is lost.
BITMAP = 27
LARGE = partial(pa.scalar, type=pa.large_string())
BASE = np.uint64(0x9E3779B97F4A7C15)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows (lang, text) in tables of about INDEX_BYTES; a longer text is in a table of its own."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        step = np.cumsum(lengths) // INDEX_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            part = int(lengths[a:b].sum())
            if held and size + part > INDEX_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(a, b - a))
            size += part
    if held:
        yield pa.Table.from_batches(held)


def _coded_words(texts: pa.ChunkedArray) -> pa.DictionaryArray:
    """All words of all texts one after another; BREAK stands at the end of each piece."""

    def coded(part: pa.Array) -> pa.DictionaryArray:
        spaced = pc.replace_substring_regex(pc.binary_join_element_wise(pc.ascii_lower(part), LARGE(BREAK), LARGE(" ")), BREAKS, f" {BREAK} ")
        words = pc.ascii_split_whitespace(spaced).flatten()
        return words.filter(pc.not_equal(words, "")).dictionary_encode()

    return pa.chunked_array([coded(part) for chunk in texts.chunks for part in byte_steps(chunk)]).unify_dictionaries().combine_chunks()


class LanguageTexts:
    """The texts of one language in one index, with a dictionary of their words."""

    def __init__(self, lang: str, texts: pa.ChunkedArray, depth: int):
        coded = _coded_words(texts)
        self.lang, self.dictionary = lang, coded.dictionary
        number = coded.indices.to_numpy() + np.int32(1)
        del coded
        number[number == pc.index(self.dictionary, BREAK).as_py() + 1] = 0
        self.n_words = int(np.count_nonzero(number))
        self.index = PhraseIndex(number, depth)
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w.as_buffer(), seed) for w in self.dictionary), np.uint64, len(self.dictionary))

    def keys(self, words: np.ndarray) -> np.ndarray:
        """A hash of each row of word numbers and of the language."""
        key = np.full(len(words), words.shape[1], np.uint64)
        for k in range(words.shape[1]):
            key = (key ^ (key >> np.uint64(29))) * BASE + self.hashes[words[:, k] - 1]
        return key ^ (key >> np.uint64(32))

    def among(self, bits: np.ndarray, found: Intervals, size: int) -> Intervals:
        """The phrases whose first ``size`` words may be in the set ``bits``."""
        return found.where(np.concatenate([np.zeros(0, bool), *(marked(bits, self.keys(self.index.spelled(part)[:, :size])) for part in found.steps(ROWS))]))

    def phrases(self, words: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(self.dictionary.take(pa.array(words[:, k] - 1)) for k in range(words.shape[1])), LARGE(" "))


def _per_language(table: pa.Table, depth: int) -> Iterator[LanguageTexts]:
    for lang in pc.unique(table["lang"]):
        yield LanguageTexts(lang.as_py(), table.filter(pc.equal(table["lang"], lang))["text"], depth)


def _frequent(docs: DataFrame, least: int) -> np.ndarray:
    """Bits at the hashes of all words and pairs that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            for texts in _per_language(table, 2):
                words = texts.index.single_words()
                for found in (words, texts.index.extend_left(words)):
                    for part in found.steps(ROWS):
                        keys = texts.keys(texts.index.spelled(part))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(part.count)], ["key", "n"])

    summed = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return hash_bits(summed.select("key"), BITMAP)


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """(lang, size, phrase, f) for every phrase of 1 to 3 words that occurs at least ``least`` times in its language.

    ``docs`` has the columns lang and text.  A row of size 0 with an empty phrase holds the number of all words.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_frequent(docs, least))

    def listed(texts: LanguageTexts) -> Iterator[pa.RecordBatch]:
        index = texts.index
        words = index.single_words()
        pairs = texts.among(bits.value, index.extend_left(words), 2)
        words = texts.among(bits.value, words, 1)
        # Triples end with a frequent pair here; they must begin with one, too.
        triples = texts.among(bits.value, index.extend_left(pairs), 2)
        yield rows(texts, 0, pa.array([""]), np.array([texts.n_words]))
        for found in (words, pairs, triples):
            for part in found.steps(ROWS):
                yield rows(texts, found.size, texts.phrases(index.spelled(part)), part.count)

    def rows(texts: LanguageTexts, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([texts.lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), phrases.cast(pa.string()), pa.array(n)],
                                          ["lang", "size", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No name here holds an index, so each is gone before the next is built.
        return chain.from_iterable(map(listed, chain.from_iterable(_per_language(table, 3) for table in gathered(batches))))

    counted = docs.mapInArrow(count, "lang string, size int, phrase string, f long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score) for each phrase of several words, at the cut that scores lowest.

    ``l`` and ``r`` count the parts before and after the cut; the score is a million times a * a / (l * r), rounded down.
    Products are exact up to 38 digits.
    """
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("rest"))
    of_part = counts.where("size > 0")
    both = parts.join(of_part.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        of_part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    exact = both.withColumn("up", (wide("a") * wide("a")).cast("decimal(32,0)") * F.lit(1000000).cast("decimal(7,0)")).withColumn("down", wide("l") * wide("r"))
    # The remainder is taken off first, so that the division leaves no fraction to round.
    score = ((F.col("up") - F.col("up") % F.col("down")) / F.col("down")).cast("long")
    return exact.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.*")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, text: str = "text", language: str = "lang") -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score), at most ``top`` a language.

    A-Z is lower-cased.  A phrase in a longer one that occurs at least half as often is left out.  Documents without
    a language count as ``und``; null and empty texts hold nothing, and repeated rows count again.  Ties in score go to
    the more frequent phrase, then to the first in the order of UTF-8 bytes.
    """
    rows = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = saved(phrase_counts(rows, least), "phrase_counts")
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))
    longer = counts.where("size = 3").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    alone = scored(counts).join(longer, ["lang", "phrase"], "left").where((F.col("size") == 3) | F.col("within").isNull() | (100 * F.col("within") < 50 * F.col("a")))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
