"""Jobs over the corpus tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    collocations, id_files, near_duplicates, packing, passage_overlap, quality_classifier, quality_rules, similar_documents, token_counts, url_filter, warc)
from tickwright.llm.encoding import tokenizer_path
from tickwright.storage import job_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_path(TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into the training sequences that hold it, similar documents next to each other."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER), end_id=1, length=SEQUENCE_LENGTH)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, then read place, number and checksum back."""
    where = job_folder(spark, "token_ids")
    files = id_files.write_ids(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER), end_id=2, folder=where)
    return id_files.read_ids(files, where)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    found = quality_rules.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("doc_id"))
    return found.select(F.col("carry").alias("doc_id"), *(f"signals.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        "base_failed", "kept")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's address: by the longest host rule that fits, else by the vocabulary."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    url = F.col("url")
    parts = _table(spark, folder, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"),
                                                  url_filter.vocabulary_hits(url).alias("hits"))
    by_rule = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))
    judged = parts.withColumn("rule", url_filter.matching_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.when(F.col("rule").isNotNull(), F.element_at(by_rule, F.col("rule"))).when(url_filter.unwanted(F.col("hits")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "hits.strict", "hits.soft")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then read all records back through the index."""
    index = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that never sees the held-out labels."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    found = quality_classifier.scored(_table(spark, folder, "documents"), labels, F.col("doc_id"), unlabelled=~held_out(F.col("id")))
    return found.select(F.col("carry").alias("doc_id"), held_out(F.col("carry")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items and the share of each that is found."""
    found = passage_overlap.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("key.id", "item_id", "coverage", "n_tiles").withColumnRenamed("id", "doc_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many 5-word shingles each document has, and the smallest doc_id of its group of documents alike to 80 %."""
    return similar_documents.similar_documents(_table(spark, folder, "documents"), width=5, percent=80)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"), least=10, top=2000)
