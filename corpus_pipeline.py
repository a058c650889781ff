"""From web documents to packed training sequences, in five stages that each work on what the last one kept.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame.  All but the last return
documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import near_duplicates, packing, passage_overlap, quality_classifier, quality_rules
from tickwright.llm.encoding import tokenizer_path
from tickwright.llm.queries import SEQUENCE_LENGTH, TOKENIZER, held_out
from tickwright.llm.shared import saved


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models and cutoffs may learn from."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7."""
    return quality_classifier.keep_good(docs, _labels(spark, folder), least=0.7, unlabelled=~held_out(F.col("id")))


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or beyond a cutoff of the quality rules."""
    return quality_rules.keep_good(docs, _labels(spark, folder))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.one_per_group(docs, shingle=3, max_distance=3)


def unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return passage_overlap.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of similar documents into the same training sequences."""
    return packing.pack(docs, tokenizer_path(TOKENIZER), end_id=1, length=SEQUENCE_LENGTH)


STAGES = [("quality classifier", well_written), ("quality rules", within_rules), ("near duplicates", distinct),
          ("benchmark decontamination", unseen), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; what each keeps is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
