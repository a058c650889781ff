"""Groups of similar documents against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pytest

from tickwright.llm import similar_documents
from tickwright.llm.overlap_search import InvertedLists
from tickwright.llm.similar_documents import part_signatures


def compared_pairwise(rows):
    """{id: (shingles, smallest linked id)} by plain sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def edited_texts(seed):
    """Invented texts of made-up words in groups of edited copies, and odd ones."""
    rng, rows = random.Random(seed), []
    for _ in range(120):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 12, 13, 20, 40, 120]))]
        for _ in range(rng.choice([1, 2, 3, 8])):
            copy = list(words)
            for _ in range(rng.randrange(0, len(words) // 25 + 2)):
                copy.insert(rng.randrange(len(copy) + 1), f"w{rng.randrange(300)}") if rng.random() < 0.5 or len(copy) < 2 else copy.pop(rng.randrange(len(copy)))
            rows.append((len(rows), " ".join(copy)))
    return rows + [(9990, None), (9991, ""), (9992, " \n\t"), (9993, "Ünï W1"), (9994, "Ünï w1"), (9995, "long word " * 40_000), (9996, "long word " * 50_000)]


@pytest.mark.parametrize("elements_a_task", [1 << 22, 200])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, elements_a_task):
    monkeypatch.setattr(similar_documents, "TASK_ELEMENTS", elements_a_task)   # 200: shards are split over tasks
    rows = edited_texts(elements_a_task)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs).collect()}
    assert got == compared_pairwise(rows)


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs).collect()}
    assert got == compared_pairwise([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (None, "a b c d e f", 2), (None, "only once", 3), (5, "a b c d e F", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(map(tuple, similar_documents.similar_documents(docs).collect()), key=repr)
    assert got == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 1, None), (5, 2, 3)], key=repr)
    assert similar_documents.similar_documents(docs.limit(0)).count() == 0


def test_whole_sets_of_unlike_texts_are_not_stored(spark, monkeypatch):
    plain, stored = similar_documents.saved, []

    def noted(df, name):
        stored.append(plain(df, name))
        return stored[-1]

    monkeypatch.setattr(similar_documents, "saved", noted)
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(404))) for i in range(40)], "doc_id long, text string")
    assert similar_documents.similar_documents(docs).where("n_shingles = 400 and component_id = doc_id").count() == 40
    held = [t.selectExpr("coalesce(sum(size(elements)), 0)").first()[0] for t in stored if "elements" in t.columns]
    assert 0 < sum(held) < 40 * 400 / 2


def test_similar_sets_share_a_signature_and_are_found():
    rng = np.random.default_rng(5)
    for _ in range(600):
        a = np.unique(rng.integers(0, 1 << 63, rng.choice([1, 3, 4, 5, 9, 10, 30, 200]), np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.1], rng.integers(0, 1 << 63, rng.integers(0, len(a) // 8 + 2), np.uint64)]))
        if not len(b):
            continue
        shared = len(np.intersect1d(a, b))
        similar = 100 * shared >= 80 * (len(a) + len(b) - shared)
        assert InvertedLists([b, a]).similar(a, 80).tolist() == ([0, 1] if similar else [1])
        if similar:
            assert set(part_signatures(a, np.array([len(a)]), 80)[1]) & set(part_signatures(b, np.array([len(b)]), 80)[1])
