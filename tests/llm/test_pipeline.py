"""The corpus pipeline over given documents, and the stages that drop rows on odd ones."""

from pyspark.sql import functions as F

import corpus_pipeline
from tickwright.llm import near_duplicates, quality_classifier, quality_rules


def test_every_stage_keeps_columns_and_only_drops_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() <= docs.count()
        docs = kept
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids


def test_one_row_of_each_group_stays(spark):
    same, other = "one two three four five", "something else than that text there"
    rows = [(1, same, "x"), (1, same, "x"), (2, same, "x"), (None, same, "x"), (3, other, "x"), (None, "no id here at all", "x"), (None, "no id here at all", "x"), (1, same, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, back string")
    kept = near_duplicates.one_per_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "no id here at all"), (1, same), (3, other)]
    assert near_duplicates.one_per_group(docs.limit(0)).count() == 0


def test_rules_keep_exactly_the_rows_judged_good(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.col("lang")))
    docs = docs.union(docs.limit(20)).union(docs.limit(3).withColumn("text", F.lit(None)))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    want = quality_rules.judged(docs, labels, F.col("doc_id")).where("kept").select("carry")
    got = quality_rules.keep_good(docs, labels).select("doc_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_quality_stages_never_shuffle_texts(spark, odd_docs, labels):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)   # as if very many texts were rejected
    try:
        for stage in (quality_classifier, quality_rules):
            kept = stage.keep_good(odd_docs, labels)
            assert "LeftAnti" not in kept._jdf.queryExecution().executedPlan().toString()
            assert kept.schema.simpleString() == odd_docs.schema.simpleString() and kept.exceptAll(odd_docs).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_classifier_keeps_exactly_the_rows_scored_high(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.union(docs.limit(20)).union(docs.limit(3).withColumn("text", F.lit(None)))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    want = quality_classifier.scored(docs, labels, F.col("doc_id")).where("score >= 0.7").select("carry")
    got = quality_classifier.keep_good(docs, labels).select("doc_id")
    assert 0 < got.count() < docs.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
