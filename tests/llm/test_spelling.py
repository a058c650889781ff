"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from tickwright.llm import spelling


def apart_by_one(a, b):
    """One edit, by trying every edit of the longer word."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared_plainly(texts):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {}
    for w, n in words.items():
        near[w] = [x for x in words if abs(len(x) - len(w)) < 2 and apart_by_one(w, x)]
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


@pytest.mark.parametrize("block_words", [4096, 3])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)   # 3: blocks are split over tasks
    rng, texts = random.Random(block_words), []
    letters = "abcdeé÷ß"
    for _ in range(60):   # invented words with misspellings at several frequencies
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(5, 9)))
        for times in (rng.choice([5, 30, 200, 1000]), 40, 7, 5, 4):
            texts.append(" ".join([word.capitalize() if times == 7 else word] * times))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])
    texts += [None, "", "short 12345678 _", "Ärgers ärgers " * 9, "x" * 3000 + " " + "longword1longword " * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert sorted(map(tuple, spelling.spelling_forms(docs).collect()), key=lambda r: r[0]) == compared_plainly(texts)
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_of_equally_frequent_forms_the_first_in_order_counts(spark):
    # Invented words: one form is the beginning of the other.
    texts = ["bordera " * 5, "border " * 30, "borders " * 30]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: (r.form, r.root, r.n_near) for r in spelling.spelling_forms(docs).collect()}
    assert got == {"bordera": ("border", "border", 2), "border": (None, "border", 2), "borders": (None, "borders", 2)}


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    want = compared_plainly([r.text for r in docs.select("text").collect()])
    assert sorted(map(tuple, spelling.spelling_forms(docs).collect()), key=lambda r: r[0]) == want
