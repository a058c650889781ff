"""Groups of documents that share most of their word shingles, found exactly.

Each document is the set of its distinct shingles.  Most documents drop out at once: a set with too many elements
that no other set holds is similar to none.  A part of each set is enough to tell, so whole sets are only made of the
texts that are left, and never stored for all.  These are dealt to shards such that similar ones always meet.  The
elements of a set are dealt to parts by their hash.  Two similar sets differ in at most d elements, so of more than
d parts at least one is equal in both.  Documents with an equal part are linked, and a shard is what hangs together
by such links.  Inside a shard the similar sets are found by a search over inverted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import byte_steps, split_words
from tickwright.llm.bitmaps import hash_bits, marked
from tickwright.llm.components import components
from tickwright.llm.overlap_search import InvertedLists
from tickwright.llm.shared import saved

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Three eighths of all hashes are below.
LOOKED_AT = np.uint64(3 << 61)
#: Bits of the bitmap of sets that stay in the search, 4 MB.
BITMAP = 25
#: Elements whose parts are computed at once.
STEP = 1 << 19
#: Elements of a shard that one task holds; a larger shard is split over several tasks.
TASK_ELEMENTS = 1 << 22
#: Times a set with too many empty parts is dealt anew before its empty parts count as parts.
DEALS = 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The ascending distinct 64-bit hashes of each text's shingles of ``width`` words.

    A-Z is lower-cased; words stand between ASCII white space.  A text with fewer words has one shingle, the
    whole text; one without words, or a null, has none.
    """
    for part in byte_steps(texts):
        words, ends = split_words(pc.ascii_lower(part))
        coded = words.dictionary_encode()
        of_word = np.fromiter((xxhash.xxh64_intdigest(w.as_buffer()) for w in coded.dictionary), np.uint64, len(coded.dictionary))
        value = of_word[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
        rolled = np.zeros(max(0, len(value) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * BASE + value[k : k + len(rolled)]
        rolled, start = mixed(rolled), 0
        for end in ends.tolist():
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            else:
                yield np.array([xxhash.xxh64_intdigest(value[start:end].tobytes())] if end > start else [], np.uint64)
            start = end


def size_bands(most: int, percent: int) -> np.ndarray:
    """Rows (least size, greatest size, greatest difference, parts) of bands of set sizes up to ``most``.

    Similar sets lie in one band or in two neighbouring ones.  Spare parts make up for those that stay empty.
    """
    rows, low = [], 1
    while not rows or rows[-1][1] < most:
        high = 100 * low // percent
        differ = 2 * high * (100 - percent) // (100 + percent)
        empty = (differ + 1) * np.exp(-low * percent / 100 / (differ + 1))
        rows.append((low, high, differ, differ + 1 + int(empty + empty**0.5)))
        low = high + 1
    return np.array(rows, np.int64)


def part_signatures(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of the parts of each set, for its own band and the next greater one.

    A pair of similar sets shares the signature of a part unless all their equal parts are empty.  That can't
    happen if one of the two has no more empty parts than there are to spare; a set with more is dealt again.
    """
    bands = size_bands(int(sizes.max(initial=1)) * 100 // percent + 1, percent)
    own = np.searchsorted(bands[:, 1], sizes)
    ends = np.cumsum(sizes)
    which, band = np.tile(np.flatnonzero(sizes), 2), np.concatenate([own[sizes > 0], own[sizes > 0] + 1])
    band = np.minimum(band, len(bands) - 1)
    out_set, out_signature = [], []
    for deal in range(DEALS + 1):
        parts, held = bands[band, 3], sizes[which]
        first = np.cumsum(parts) - parts
        element = values[np.repeat(ends[which] - np.cumsum(held), held) + np.arange(held.sum())]
        drawn = mixed(element + np.uint64(deal)) >> np.uint64(32)
        place = np.repeat(first, held) + (drawn * np.repeat(parts, held).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, place, element)
        row = np.repeat(np.arange(len(which)), parts)
        number = np.arange(len(row)) - first[row]
        use = (sums != 0) | (deal == DEALS)
        tag = (np.uint64(deal) << np.uint64(56)) + (band[row].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64)
        out_set.append(which[row[use]])
        out_signature.append(mixed(sums[use] + mixed(tag[use] + np.uint64(1))))
        short = np.bincount(row[sums == 0], minlength=len(which)) > parts - bands[band, 2] - 1
        if not short.any():
            break
        which, band = which[short], band[short]
    return np.concatenate(out_set), np.concatenate(out_signature)


def _rows(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column one after another, and the size of each list."""
    lists = batch.column(column)
    return lists.flatten().to_numpy().view(np.uint64), pc.list_value_length(lists).to_numpy().astype(np.int64)


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) for rows (key, node), ordered by both, with the key of the row before and another node; known links pass through."""
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        key, node = (np.concatenate([last[i], batch.column(i).to_numpy()]) for i in range(2))
        same = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1])) + 1
        known = batch.filter(pc.is_valid(batch.column("other")))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([node[same], known.column("node").to_numpy()])),
                                          pa.array(np.concatenate([node[same - 1], known.column("other").to_numpy()]))], ["a", "b"])
        last = np.array([key[-1:], node[-1:]])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about STEP elements each."""
    for batch in batches:
        step = np.cumsum(pc.list_value_length(batch.column("elements")).to_numpy()) // STEP
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _with_company(sets: DataFrame, percent: int) -> DataFrame:
    """(node, text_hash) of the sets that may be similar to another one, by how many elements no other set holds.

    ``sets`` has the ``size`` of each set, but as ``elements`` only those with a hash below LOOKED_AT, ``looked_at`` in
    number.  A set similar to another one has at most 100 - ``percent`` % of its elements to itself, so more than that
    among those looked at rules it out.  Of several texts with the same set one is named.
    """

    def looked_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _steps(batches):
            element, sizes = _rows(part, "elements")
            element, node = element.view(np.int64), np.repeat(part.column("node").to_numpy(), sizes)
            order = np.lexsort((node, element))
            element, node = element[order], node[order]
            fresh = np.concatenate([[True], (element[1:] != element[:-1]) | (node[1:] != node[:-1])])[: len(node)]
            element, node = element[fresh], node[fresh]
            same = element[1:] == element[:-1]
            first, told = np.concatenate([[True], ~same])[: len(node)], np.concatenate([same, [False]])[: len(node)]
            # Of the sets that hold an element here one goes on; that they share it is known and dealt by set.
            known = node[~first | told]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([element[first], known])), pa.array(np.concatenate([node[first], known])),
                 pa.array(np.concatenate([told[first], np.ones(len(known), bool)])), pa.array(np.arange(first.sum() + len(known)) >= first.sum())],
                ["element", "node", "told", "known"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nodes of elements that several sets hold, once for each; ``batches`` are ordered by element and node."""
        last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            element, node, told = (np.concatenate([last[i], batch.column(i).to_numpy(zero_copy_only=False)[~known]]) for i in range(3))
            fresh = np.concatenate([[True], (element[1:] != element[:-1]) | (node[1:] != node[:-1])])[: len(node)]
            element, node, told = element[fresh], node[fresh], told[fresh]
            same = element[1:] == element[:-1]
            company = np.concatenate([[False], same])[: len(node)] | np.concatenate([same, [False]])[: len(node)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([node[company & ~told], batch.column("node").to_numpy()[known]]))], ["node"])
            last = element[-1:], node[-1:], (told | company)[-1:]

    pieces = sets.select("node", "elements").mapInArrow(looked_at, "element long, node long, told boolean, known boolean")
    ordered = pieces.repartition("element").sortWithinPartitions("element", "node")
    company = ordered.mapInArrow(shared, "node long").groupBy("node").agg(F.count("*").alias("shared"))
    alone = F.col("looked_at") - F.coalesce("shared", F.lit(0))
    slim = sets.groupBy("node").agg(*(F.min(c).alias(c) for c in ("size", "looked_at", "text_hash")))
    left = slim.join(company, "node", "left").where(100 * alone <= (100 - percent) * F.col("size"))
    return saved(left.select("node", "text_hash"), "sets_with_company")


def _node(elements: np.ndarray) -> int | None:
    """A number for a set of elements; none for the empty set."""
    return xxhash.xxh64_intdigest(elements.tobytes()) - (1 << 63) if len(elements) else None


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def _whole_sets(texts: DataFrame, left: DataFrame, width: int) -> DataFrame:
    """(node, elements) for each node of ``left``, made anew from the only column of ``texts``."""
    bits = texts.sparkSession.sparkContext.broadcast(hash_bits(left.select("text_hash"), BITMAP))

    @F.arrow_udf("boolean")
    def may_be_left(hashes: pa.Array) -> pa.Array:
        return pa.array(marked(bits.value, hashes.to_numpy().view(np.uint64)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_steps(batch.column(0)):
                sets = list(shingle_sets(part, width))
                yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), _lists(sets)], ["node", "elements"])

    # The bitmap spares most texts, the bulk of the data, the way to the join.
    sets = texts.where(may_be_left(F.xxhash64(*texts.columns))).mapInArrow(whole, "node long, elements array<long>")
    return saved(sets.join(left, "node", "left_semi").dropDuplicates(["node"]), "compared_sets")


def _shards(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for every set that has a part in common with another one; similar sets have the same root."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _steps(batches):
            owner, signature = part_signatures(*_rows(part, "elements"), percent)
            node = part.column("node").to_numpy()[owner]
            order = np.lexsort((node, signature))
            node, signature = node[order], signature[order].view(np.int64)
            again = np.concatenate([[False], signature[1:] == signature[:-1]])
            # Of sets that share a part here, one row goes on; the others are linked to it at once.
            before = np.flatnonzero(~again)[np.cumsum(~again) - 1]
            links = np.unique(np.stack([node[again], node[before[again]]]), axis=1)
            links = links[:, links[0] != links[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([signature[~again], links[0]])), pa.array(np.concatenate([node[~again], links[0]])),
                 pa.concat_arrays([pa.nulls(int((~again).sum()), pa.int64()), pa.array(links[1])])], ["signature", "node", "other"])

    parts = sets.select("node", "elements").mapInArrow(signatures, "signature long, node long, other long")
    sorted_parts = parts.repartition("signature").sortWithinPartitions("signature", "node")
    rooted = components(saved(sorted_parts.mapInArrow(_equal_neighbours, "a long, b long").distinct(), "shared_parts"))
    return rooted.union(rooted.select("root", "root").distinct())


def _search(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between each query and the sets of its shard that are similar to it.

    ``members`` (root, tasks, node, elements) are indexed, dealt to ``tasks`` tasks a shard; ``queries`` have the same
    columns and go to all of them.  Links that only join what a task has joined before are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, nodes, sets, lists, group = None, [], [], None, None
        for batch in batches:
            out = []
            elements, sizes = _rows(batch, "elements")
            ends = np.cumsum(sizes)
            rows = zip(batch.column("root").to_pylist(), batch.column("task").to_pylist(), batch.column("query").to_pylist(), batch.column("node").to_pylist(), ends - sizes, ends)
            for root, task, query, node, start, end in rows:
                if (root, task) != place:
                    place, nodes, sets, lists = (root, task), [], [], None
                if not query:
                    nodes.append(node)
                    sets.append(elements[start:end].copy())
                    continue
                if not nodes:
                    continue
                if lists is None:
                    lists, group = InvertedLists(sets), np.arange(len(nodes))
                    names, sets = np.array(nodes), []
                    outside: dict[int, int] = {}
                    number = {n: i for i, n in enumerate(nodes)}
                found = lists.similar(elements[start:end], percent)
                mine = group[number[node]] if node in number else outside.setdefault(node, -1 - len(outside))
                for other in np.unique(group[found]).tolist():
                    if other != mine:
                        out.append((node, int(names[found[group[found] == other][0]])))
                        group[group == other] = mine
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(2)], ["a", "b"])

    indexed = members.withColumn("task", F.pmod(F.xxhash64("node"), "tasks").cast("int")).withColumn("query", F.lit(False))
    asked = queries.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks").cast("int") - 1))).withColumn("query", F.lit(True))
    rows = indexed.unionByName(asked).select("root", "task", "query", "node", "elements")
    return rows.repartition("root", "task").sortWithinPartitions("root", "task", "query", "node").mapInArrow(search, "a long, b long")


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """(node, root) for every set that is similar to another one; sets linked through others have the same root.

    ``sets`` has a number of each distinct set, ``node``, and its ``elements``, ascending distinct hashes.  The first
    set of each shard is searched for first.  What is similar to it hangs together already, so only the rest is
    searched for then: a large group of alike sets costs one search, not one a set.
    """
    members = saved(sets.join(_shards(sets, percent), "node"), "shard_members")
    tasks = members.groupBy("root").agg(F.ceil(F.sum(F.size("elements")) / TASK_ELEMENTS).alias("tasks"))
    placed = members.join(tasks, "root")
    first = saved(_search(placed, placed.where("node = root"), percent), "first_links")
    reached = first.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    left = saved(placed.where("node <> root").join(reached, "node", "left_anti"), "sets_left")
    rest = _search(placed.join(left.select("root").distinct(), "root", "left_semi"), left, percent)
    return components(first.union(saved(rest, "further_links")))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, its number of distinct shingles, and the smallest id reachable over similar ones.

    Null, empty and blank texts have no shingles and only reach themselves.  Rows without an id belong to their
    group but never name it.  Repeated rows all stay; a very long text is one set like any other.
    """

    @F.arrow_udf("struct<node: long, size: long, looked_at: int, elements: array<long>>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            nodes, sizes, looked_at = [], [], []
            for elements in shingle_sets(texts, width):
                nodes.append(_node(elements))
                sizes.append(len(elements))
                looked_at.append(elements[: np.searchsorted(elements, LOOKED_AT)].copy())
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(map(len, looked_at), pa.int32()), _lists(looked_at)],
                                             names=["node", "size", "looked_at", "elements"])

    texts = docs.select(F.col(text).alias("text"))
    described_rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), described(F.col(text)).alias("s"))
    rows = saved(described_rows.select("id", "text_hash", "s.*"), "looked_at_shingles")
    left = _with_company(rows.where("node is not null"), percent)
    roots = similar_sets(_whole_sets(texts, left, width), percent)
    slim = rows.select("id", "node", F.col("size").alias("n_shingles"))
    classes = slim.where("node is not null").groupBy("node").agg(F.min("id").alias("least"))
    linked = classes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    named = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return slim.join(named, "node", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
