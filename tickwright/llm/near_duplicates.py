"""Near-duplicate groups of fingerprints, found at anchor points that cover the space of fingerprints.

The bits are parted into bands, so many that a pair within the distance differs by at most one bit in some
band.  In a band the anchors are the code words of a perfect Hamming code: every value lies within one bit of
exactly one anchor.  A fingerprint is at home at that anchor and also visits each anchor within two bits, the
covering radius plus the one bit a pair may differ.  So each pair meets at the home of either one, and full
fingerprints are compared only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import components
from tickwright.llm.fingerprints import fingerprint
from tickwright.llm.shared import saved


def anchor_flips(check_bits: int) -> list[list[int]]:
    """For each syndrome, the bit flips that lead to the anchors within two bits, that of the home first."""
    size = 1 << check_bits
    bit = [0, *(1 << (i - 1) for i in range(1, size))]
    return [[0] + [0] * (size // 2 - 1)] + [
        [bit[s], *(bit[i] | bit[i ^ s] for i in range(1, size) if i < i ^ s)] for s in range(1, size)]


def _band_anchors(fp: Column, band: int, width: int) -> Column:
    """The anchors of one band as an array, the home first; the band's number is part of each."""
    check_bits = (width + 1).bit_length() - 1
    length = (1 << check_bits) - 1
    value = F.shiftrightunsigned(fp, band * width).bitwiseAND(F.lit((1 << length) - 1))
    syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(sum(1 << (i - 1) for i in range(1, length + 1) if i >> j & 1)))) % 2)
                   * (1 << j) for j in range(check_bits))
    flips = F.array(*(F.array(*(F.lit(f).cast("long") for f in row)) for row in anchor_flips(check_bits)))
    # A value that is an anchor visits no other: the next anchors are three bits away.
    reached = F.when(syndrome == 0, F.array(F.lit(0).cast("long"))).otherwise(F.get(flips, syndrome.cast("int")))
    return F.transform(reached, lambda f: F.struct(F.lit(band).alias("band"), value.bitwiseXOR(f).alias("anchor")))


def close_pairs(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one column of distinct longs.  A pair that meets at several anchors appears as often.
    """
    fp, = fingerprints.columns
    bands = max_distance // 2 + 1
    anchors = F.concat(*(_band_anchors(F.col("fp"), band, min(64 // bands, 63)) for band in range(bands)))
    if max_distance == 0:
        return fingerprints.select(F.col(fp).alias("a"), F.col(fp).alias("b")).limit(0)
    homes = F.array(*(F.get(_band_anchors(F.col("fp"), band, min(64 // bands, 63)), F.lit(0)) for band in range(bands)))
    rows = fingerprints.select(F.col(fp).alias("fp"))
    home = rows.select(F.col("fp").alias("a"), F.inline(homes))
    visit = rows.select(F.col("fp").alias("b"), F.inline(anchors))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    # Each fingerprint becomes many rows here, which its table's size doesn't tell: neither side is small enough to broadcast.
    return home.join(visit.hint("merge"), ["band", "anchor"]).where(near).select("a", "b")


def duplicate_groups(rows: DataFrame, max_distance: int = 3) -> DataFrame:
    """Give each row of (id, fingerprint) the smallest id reachable over links of at most ``max_distance`` bits.

    Equal fingerprints are one point of the search, so a large group of copies costs no more than one row.
    Rows without an id belong to their group but never name it; repeated rows all stay.
    """
    points = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    links = saved(close_pairs(points.select("fingerprint"), max_distance).distinct(), "fingerprint_links")
    roots = components(links)
    linked = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(linked.select("fingerprint", "root").join(named, "root").drop("root"), "fingerprint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row per document: its id, its fingerprint as a long, and the smallest id of its group.

    Null texts count as empty; texts without words have fingerprint 0 and are linked like any other.
    """
    rows = docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint"))
    grouped = duplicate_groups(saved(rows, "document_fingerprints"), max_distance)
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                  max_distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, with all its columns.

    Of repeated rows with that id one stays; a group without any id keeps one row as well.  Rows are named by two
    hashes of all their columns, and only the rows to drop are joined with the documents.
    """
    columns = [docs[c] for c in docs.columns]   # not by name: the joined table may have the same names
    names = [F.xxhash64(*columns), F.hash(*columns)]
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), names[0].alias("row_a"), names[1].alias("row_b"))
    slim = saved(docs.select(row.alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "document_fingerprints")
    grouped = duplicate_groups(slim, max_distance).groupBy("id").agg(F.count("*").alias("copies"), F.first("component_id").alias("first"))
    # Equal rows can't be told apart: the first of a group is taken out as well if it is repeated, and then put back once.
    out = saved(grouped.where("id <> first or copies > 1").select("id.row_a", "id.row_b", (F.col("id") == F.col("first")).alias("back")), "dropped_documents")
    same = (names[0] == out.row_a) & (names[1] == out.row_b)
    again = docs.join(out.where("back"), same, "left_semi").dropDuplicates()
    return docs.join(out, same, "left_anti").unionByName(again)
