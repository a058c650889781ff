"""Quality rules and classifier, near-duplicates, benchmark passages and URLs against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tickwright.llm import near_duplicates, passage_overlap, quality_classifier, quality_rules, queries, url_filter
from tickwright.llm.components import components
from tickwright.llm.text_features import NAMES


def test_counts_of_texts(odd_docs):
    texts = odd_docs.select("text", quality_rules.text_signals(F.col("text")).alias("s")).collect()
    for text, s in texts:
        text = text or ""
        words, lines, seen = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)], {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        assert (s.n_words, s.word_chars, s.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (s.n_symbols, s.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))


def test_allowed_rejections_are_exact(spark):
    from math import comb

    for n, risk, error in ((50, 0.02, 0.05), (400, 0.02, 0.05), (1000, 0.01, 0.001)):
        total, want = 0.0, -1
        for k in range(n + 1):
            total += comb(n, k) * risk**k * (1 - risk) ** (n - k)
            if total > error:
                break
            want = k
        assert spark.range(1).select(quality_rules.allowed_rejections(F.lit(n), risk, error)).first()[0] == want


def test_rules_reject_marked_texts_and_keep_good_ones(spark):
    good = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en") for i in range(2500)]
    marked = [(10_000 + i, " ".join(f"w{i}x{k}%%" for k in range(60)), "en") for i in range(20)]
    docs = spark.createDataFrame(good + marked, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")).collect()}
    assert not kept & {i for i, *_ in marked} and len(kept) >= 0.98 * len(good)


def test_filters_take_odd_and_empty_tables(spark, odd_docs, empty_docs, labels):
    bench = spark.createDataFrame([(1, "The cat sat on the mat."), (2, None), (2, "")], "item_id long, text string")
    for stage in (lambda d: quality_rules.keep_good(d, labels), lambda d: quality_classifier.keep_good(d, labels),
                  near_duplicates.one_per_group, lambda d: passage_overlap.without_benchmark(d, bench)):
        assert stage(odd_docs).columns == odd_docs.columns and stage(odd_docs).count() <= odd_docs.count()
        assert stage(empty_docs).count() == 0
    assert {r.doc_id for r in passage_overlap.without_benchmark(odd_docs, bench).collect()} == {None, 0, 1, 2, 3, 4, 6, 7}


def test_classifier_on_held_out_labels(spark, data_dir):
    scores = queries.document_quality_scores(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    held = scores.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.95


def test_close_pairs_are_not_searched_by_broadcast(spark):
    # A fingerprint becomes dozens of rows in this join, so a table that looks small would fill the driver's memory.
    found = near_duplicates.close_pairs(spark.createDataFrame([(0,), (7,), (15,)], "fingerprint long"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(0, 7), (7, 15)}


def test_near_duplicate_groups_equal_brute_force(spark):
    pick, fps = random.Random(5), []
    for _ in range(60):
        fps.append(pick.getrandbits(64))
        for _ in range(6):   # chains of neighbours at one to four bits
            fps.append(fps[-1] ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    fps += fps[:5] + [0, 0, 1]
    group = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            least = min(group[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 3)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    rows = spark.createDataFrame([(i, int(np.uint64(f).view(np.int64))) for i, f in enumerate(fps)], "id long, fingerprint long")
    got = {r.id: r.component_id for r in near_duplicates.duplicate_groups(rows, 3).collect()}
    assert got == dict(enumerate(group))


def test_fingerprints_equal_brute_force(odd_docs):
    for row in near_duplicates.near_duplicates(odd_docs.where("doc_id is not null")).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        words = (row.text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        assert row.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect() if r.node != r.root} == {(i, 0) for i in range(1, 41)} | {(100, 99)}


def test_reordered_and_edited_passages_are_found(spark):
    item = [f"word{i}" for i in range(40)]
    docs = {1: item[20:] + ["x"] * 9 + item[:20], 2: item[:7] + ["y"] * 30, 3: item[:18] + ["changed"] + item[19:], 4: ["other"] * 50}
    frame = spark.createDataFrame([(k, " ".join(v).upper() + "!") for k, v in docs.items()], "doc_id long, text string")
    found = passage_overlap.benchmark_passages(frame, spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.key.id, r.n_tiles, round(r.coverage, 3)) for r in found} == {(1, 2, 1.0), (3, 2, 0.975)}


def greedy_tiles(doc, item, least):
    """Longest common run of unmarked words, marked again and again, by trying every pair of places."""
    free_doc, free_item, found = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for q in range(len(item)):
            for p in range(len(doc)):
                n = 0
                while p + n < len(doc) and q + n < len(item) and free_doc[p + n] and free_item[q + n] and doc[p + n] == item[q + n]:
                    n += 1
                if n > best[2]:
                    best = (p, q, n)
        if best[2] < least:
            return found
        found.append(best)
        for i in range(best[2]):
            free_doc[best[0] + i] = free_item[best[1] + i] = False


def places_and_seeds(words):
    _, _, at, seed = next(passage_overlap.seeds(pa.array([" ".join(words)])))
    return at, seed


def test_tiles_equal_brute_force():
    pick = random.Random(3)
    for vocabulary in (1, 2, 2, 3, 3, 5) * 10:
        doc, item = ([f"w{pick.randrange(vocabulary)}" for _ in range(pick.randint(5, 50))] for _ in range(2))
        assert passage_overlap.tiles(*places_and_seeds(doc), *places_and_seeds(item)) == greedy_tiles(doc, item, passage_overlap.SEED_WORDS)


def test_repetitive_documents_take_linear_memory(spark):
    docs = spark.createDataFrame([(1, "0 " * 100_000), (2, "0 " * 300), (3, "0 1 " * 50_000)], "doc_id long, text string")
    found = passage_overlap.benchmark_passages(docs, spark.createDataFrame([(7, "0 " * 400)], "item_id long, text string")).collect()
    assert {(r.key.id, r.n_tiles, r.coverage) for r in found} == {(1, 1, 1.0), (2, 1, 0.75)}


def test_classifier_sums_equal_numpy(spark):
    pick = np.random.default_rng(1)
    x, good, unlabelled = pick.random((200, len(NAMES))).astype(np.float32), pick.random(200) < 0.4, pick.random(200) < 0.8
    rows = spark.createDataFrame([(r.tolist(), bool(g), bool(u)) for r, g, u in zip(x, good, unlabelled)], "features array<float>, good boolean, unlabelled boolean").repartition(7)
    width = 2 * len(NAMES) + 1
    model = quality_classifier.Model(x.mean(axis=0), x.std(axis=0), pick.normal(size=width))
    got = quality_classifier.total(rows, lambda *a: quality_classifier.risk_parts(model, *a), 3 + 2 * width + width * width)
    inputs = model.inputs(x.astype(np.float64))
    z = inputs @ model.weights
    high = 1 / (1 + np.exp(-z))
    assert np.allclose(got[:3], [np.log1p(np.exp(z))[unlabelled].sum(), np.log1p(np.exp(z))[good].sum(), z[good].sum()])
    assert np.allclose(got[3 : 3 + width], (inputs * high[:, None])[unlabelled].sum(axis=0))
    assert np.allclose(got[3 + 2 * width :].reshape(width, width), sum(h * (1 - h) * np.outer(i, i) for i, h, u in zip(inputs, high, unlabelled) if u))


def test_class_prior_of_a_known_mixture():
    pick = np.random.default_rng(2)
    good, bad = pick.beta(8, 2, 50_000), pick.beta(2, 8, 50_000)
    for prior in (0.3, 0.6, 0.9):
        mixed = np.concatenate([pick.choice(good, int(50_000 * prior)), pick.choice(bad, int(50_000 * (1 - prior)))])
        counts = (np.histogram(x, quality_classifier.LEVELS, (0, 1))[0].astype(float) for x in (good, mixed))
        assert abs(quality_classifier.class_prior(*counts) - prior) < 0.03


def test_url_parts_rules_and_terms(spark):
    rules = ["net/", "example.net/en/", "org/fr/"]
    cases = {None: ("", "", None), "no scheme/a": ("", "", None), "http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/"),
             "http://b.net/x": ("b.net", "/x", "net/"), "http://b.net": ("b.net", "", None), "http://bnet/x": ("bnet", "/x", None), "x://q.org/fr/#a": ("q.org", "/fr/", "org/fr/")}
    frame = spark.createDataFrame([(u,) for u in cases], "u string").select("u", url_filter.host_of(F.col("u")).alias("h"), url_filter.path_of(F.col("u")).alias("p"))
    for r in frame.withColumn("r", url_filter.matching_rule(F.col("h"), F.col("p"), rules)).collect():
        assert (r.h, r.p, r.r) == cases[r.u]
    terms = spark.createDataFrame([("http://x.com/poker/casino",), ("http://x.com/poker-poker",), ("http://essex.com/xxxl",), ("http://a.com/xxx",), (None,)], "u string")
    assert [r[0] for r in terms.select(url_filter.unwanted(url_filter.vocabulary_hits(F.col("u")))).collect()] == [True, False, False, True, False]


def test_hosts_named_for_what_they_sell_are_unwanted(spark):
    # Made-up addresses.
    unwanted = ["http://royal-casinos.com/en/1", "https://m.best-betting.net", "http://sports.bets/today", "https://ads.news.org/x.js", "http://buy.pills.org?x=1",
                "http://spam.example/a", "http://a.com/camgirl/7", "http://a.com/casinos/jackpots"]
    wanted = ["http://news.com/bank-bets-on-growth", "http://news.com/casino-casinos", "http://alphabets.org/", "http://a.com/ads?to=http://ads.b.com", "http://leads.com", "pills", ""]
    frame = spark.createDataFrame([(u,) for u in unwanted + wanted], "u string")
    found = {r.u: r.bad for r in frame.select("u", url_filter.unwanted(url_filter.vocabulary_hits(F.col("u"))).alias("bad")).collect()}
    assert found == dict.fromkeys(unwanted, True) | dict.fromkeys(wanted, False)
