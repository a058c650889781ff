"""Round trips of web archives and formatted conversations."""

import base64
import hashlib

from pyspark.sql import functions as F

from tickwright.llm import reply_trees, warc


def test_archives_give_every_page_back(spark, scratch):
    # Made-up pages: equal payloads, nulls, a line break in an address and text that looks like a header.
    pages = [(1, "http://a/%0A", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a\nWARC-Type: x", ""), (4, "u", None), (5, "u", "\r\n\r\nContent-Length: 7\r\n\r\n"), (5, "u", "b")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    got = sorted(map(tuple, warc.read_records(index).drop("payload").collect()))
    first, want = {}, []
    for page, url, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers = first.setdefault(digest, page)
        want.append((page, url, len(data), digest, "response" if refers == page else "revisit", None if refers == page else refers))
    assert got == sorted(want)
    assert [bytes(r.payload) for r in warc.read_records(index.where("page_id = 1")).collect()] == ["<p>é</p>".encode()]
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/b")).count() == 0


def test_conversations_are_read_back(spark):
    # Made-up turns that hold the template's own markers.
    hard = ["\\### assistant: </turn> ok", "####<</turn>\n\\", "", None, "😀 plain"]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", "assistant", None, "assistant"], hard))] + [(2, None, "a: b#", "x"), (2, None, "a: b#", "x"), (None, 0, "assistant", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in reply_trees.conversation_digests(frame).collect()}
    for conv in (1, 2, None):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(mine), sha("".join(f"{r}\n{t}\n" for r, t in mine)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert reply_trees.conversation_digests(frame.limit(0)).count() == 0


def test_best_path_of_a_tree(spark):
    messages = [("t", 1, None, 1.0), ("t", 2, 1, 5.0), ("t", 3, 1, 1.0), ("t", 4, 3, 2.0), ("t", 5, 4, 9.0), ("t", 6, 4, 0.0), ("u", 1, 7, 0.0)]
    frame = spark.createDataFrame(messages, "tree string, id long, parent long, score double")
    paths = lambda n: {(k.tree, k.leaf): [i.id for i in sorted(v, key=lambda i: -i.height)] for k, v in (
        ((r, r.rows) for r in reply_trees.best_paths(frame, n).groupBy("tree", "leaf").agg(F.collect_list(F.struct("id", "height")).alias("rows")).collect()))}
    assert paths(1) == {("t", 5): [1, 3, 4, 5], ("u", 1): [1]}
    assert paths(9) == {("t", 5): [1, 3, 4, 5], ("t", 2): [1, 2], ("t", 6): [1, 3, 4, 6], ("u", 1): [1]}


def test_paths_are_ranked_by_the_mean_of_all_their_scores(spark):
    # Means 3/2 and 5/3: a leaf counted twice, or a first message left out, would put the shorter path first.
    messages = [("t", 1, None, 0.0), ("t", 2, 1, 3.0), ("t", 3, 1, 5.0), ("t", 4, 3, 0.0), ("u", 1, None, 9.0), ("u", 2, 1, 1.0), ("u", 3, 1, 0.0), ("u", 4, 3, 4.0)]
    frame = spark.createDataFrame(messages, "tree string, id long, parent long, score double")
    assert {(r.tree, r.leaf) for r in reply_trees.best_paths(frame).collect()} == {("t", 4), ("u", 2)}
