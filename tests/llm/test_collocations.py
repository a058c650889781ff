"""Phrase counts and collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickwright.llm import collocations
from tickwright.llm.phrase_index import PhraseIndex


def counted_plainly(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [n for p, n in f.items() if len(p) == 3 and n >= least and phrase in (p[:2], p[1:])] if len(phrase) == 2 and a >= least else []
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "INDEX_BYTES", 3000)   # many small indexes
    rng, rows = random.Random(3), []
    vocabulary = ["New", "york", "city", "über", "l'eau", "the", "of", "a b", "x", "漢字", "end", "Z"]
    for _ in range(400):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("fr", " . "), ("en", "word " * 9000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    for top in (2000, 7):
        assert sorted(map(tuple, collocations.collocations(docs, top=top).collect())) == counted_plainly(rows, top=top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    want = counted_plainly([tuple(r) for r in docs.select("lang", "text").collect()])
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == want


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {"a": 3_000_000_019, "b": 4_000_000_007, "a b": 2_999_999_999, "c": 7, "a c": 7}
    rows = spark.createDataFrame([("en", p.count(" ") + 1, p, n) for p, n in counts.items()], "lang string, size int, phrase string, f long")
    got = {r.phrase: r.score for r in collocations.scored(rows).collect()}
    assert got == {p: 10**6 * n * n // (counts[p[0]] * counts[p[2]]) for p, n in counts.items() if " " in p}


def test_index_counts_every_phrase():
    rng = np.random.default_rng(2)
    for _ in range(200):
        words = rng.integers(0, rng.choice([2, 4, 9]), rng.integers(0, 60))
        index = PhraseIndex(words, 3)
        ones = index.single_words()
        left, right = index.extend_left(ones), index.extend_right(ones)
        for found in (ones, left, right, index.extend_left(left), index.extend_right(right), index.extend_left(right)):
            runs = (tuple(words[i : i + found.size].tolist()) for i in range(len(words) - found.size + 1))
            assert dict(zip(map(tuple, index.spelled(found).tolist()), found.count.tolist())) == Counter(r for r in runs if 0 not in r)


def test_phrases_leave_a_task_in_short_batches(spark, monkeypatch):
    # One batch with all phrases of an index takes as much memory again as the index, here and in the reader.
    monkeypatch.setattr(collocations, "ROWS", 50)
    sizes = []
    bits, table = np.full(1 << 10, 255, np.uint8), pa.table({"lang": ["en"], "text": [" ".join(f"w{i % 400}" for i in range(4000))]})

    class Documents:
        sparkSession = spark

        def mapInArrow(self, count, schema):
            sizes.extend(len(batch) for batch in count(iter(table.to_batches())))
            return spark.createDataFrame([], schema)

    monkeypatch.setattr(collocations, "_frequent", lambda docs, least: bits)
    collocations.phrase_counts(Documents())
    assert max(sizes) <= 50 and sum(sizes) == 1 + 3 * 400


def test_index_takes_32_bits_a_position():
    index = PhraseIndex(np.arange(1, 1000), 3)
    assert {a.dtype.itemsize for a in (index.words, index.order, index.before, index.back)} == {4}
