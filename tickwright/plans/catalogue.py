"""Course catalogue jobs: page plan, page fetch results, flattened products, CSV per category, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import catalogue as C
from tickwright.sinks.csv_export import export_by_key
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue_pages")


def _results(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    return C.page_results(pages, C.page_plan(C.probes(pages)))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Page size, announced courses and number of pages of each category's probe."""
    return C.probes(_pages(spark, folder)).select("category", "page_limit", "total_count", "n_pages")


def page_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Every page request of every category, pages 1..n_pages, with its URL."""
    return C.page_plan(C.probes(_pages(spark, folder)))


def paged_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each expected page's landed fetch: status, whether it held products, and how many."""
    return _results(spark, folder).select("category", "page", "fetch_id", "status", "ok", "n_products")


def course_link(spark: SparkSession, folder: str) -> DataFrame:
    """Each course's page link built from the link prefix and its id."""
    return C.products(_results(spark, folder)).select("category", "page", "position", "id", "link")


def json_field(spark: SparkSession, folder: str) -> DataFrame:
    """Nested lookups of each course: owner name and cover image URL, null when missing."""
    return C.products(_results(spark, folder)).select("category", "page", "position", "owner_name", "cover_image")


def ingest_catalogue(spark: SparkSession, folder: str, link_prefix: str = C.LINK_PREFIX) -> DataFrame:
    """Flatten every good page's products into 18 columns and write one CSV per category.

    Failed pages are written to a report beside the export and skipped.
    """
    out = job_folder(spark, "ingest_catalogue")
    results = _results(spark, folder)
    results.where(~F.col("ok")).select("category", "page", "url", "fetch_id", "status").write.mode(
        "overwrite").parquet(f"{out}/failed_pages")
    C.products(results, link_prefix).write.mode("overwrite").parquet(f"{out}/products")
    landed = spark.read.parquet(f"{out}/products")
    export_by_key(landed, landed.select("category"), "category", ["page", "position"], C.PRODUCT_NAMES,
                  f"{out}/export")
    return landed.select(*C.PRODUCT_NAMES)


def catalogue_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: announced courses, pages expected, fetched and failed, products and distinct ids."""
    pages = _pages(spark, folder)
    probe = C.probes(pages)
    results = C.page_results(pages, C.page_plan(probe))
    per_page = results.groupBy("category").agg(
        F.count(F.when(F.col("ok"), F.lit(1))).alias("pages_ok"))
    prods = C.products(results).groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("id").alias("distinct_ids"))
    z = F.lit(0).cast("bigint")
    joined = probe.join(per_page, "category", "left").join(prods, "category", "left")
    pages_ok = F.coalesce(F.col("pages_ok"), z)
    return joined.select(
        "category", F.col("total_count").alias("expected_count"), "n_pages", pages_ok.alias("pages_ok"),
        (F.coalesce(F.col("n_pages"), z) - pages_ok).alias("pages_failed"),
        F.coalesce(F.col("products"), z).alias("products"), F.coalesce(F.col("distinct_ids"), z).alias("distinct_ids"))


def catalogue_duplicate_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Courses listed more than once within a category, with the first and last page they appear on."""
    prods = C.products(_results(spark, folder)).where(F.col("id").isNotNull())
    return (prods.groupBy("category", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .where(F.col("copies") > 1))


def catalogue_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Expected catalogue pages that failed or never landed, to fetch again."""
    return (_results(spark, folder).where(~F.col("ok"))
            .select("category", "page", "url", F.col("status").alias("last_status")))


def instructor_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Which instructors sell most: courses, tickets sold and their value at list price."""
    return C.sales_by_owner(_results(spark, folder))
