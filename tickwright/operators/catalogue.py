"""Paged catalogue: probe, page plan, per-page results and flattened products.

A category is first requested without a page (the probe); its ``_metadata``
gives the page size and the number of courses, hence pages
1..ceil(count / limit).  Every landed row is parsed in the JVM as VARIANT,
so a failed page (HTML, 429, missing array) simply yields no products and
never stops the rest.  Work is keyed by (category, page); per-category
reports aggregate with map-side combining, so one large category is not one
hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.once import with_once
from tickwright.operators.merge import latest_per_key

LINK_PREFIX = "https://courses.example/courses/"
PRODUCTS_PATH = "$.data.courseData.products"

# Output column, JSON path in a product, Spark type.
PRODUCT_COLUMNS = [
    ("id", "$._id", "string"),
    ("category", None, "string"),
    ("uniquename", "$.uniquename", "string"),
    ("title", "$.title", "string"),
    ("status", "$.status", "string"),
    ("link", None, "string"),
    ("price", "$.price", "double"),
    ("preordered_price", "$.preOrderedPrice", "double"),
    ("average_rating", "$.averageRating", "double"),
    ("num_rating", "$.numRating", "bigint"),
    ("owner_name", "$.owner.name", "string"),
    ("sold_num", "$.numSoldTickets", "bigint"),
    ("bookmark_count", "$.bookmarkCount", "bigint"),
    ("meta_description", "$.metaDescription", "string"),
    ("cover_image", "$.coverImage.url", "string"),
    ("incubate_time", "$.incubateTime", "string"),
    ("publish_time", "$.publishTime", "string"),
    ("video_length", "$.totalVideoLengthInSeconds", "double"),
]
PRODUCT_NAMES = [c for c, _, _ in PRODUCT_COLUMNS]


def _number(v: Column, path: str) -> Column:
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    is_num = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, path, "bigint"))


def probes(pages: DataFrame) -> DataFrame:
    """Per category, its latest unpaged request with the paging it reports.

    Columns: category, fetch_id, url, status, page_limit, total_count,
    n_pages (null when the probe failed or the limit is 0; 0 when nothing is listed).
    """
    first = pages.where(F.col("page").isNull()).select("category", "fetch_id", "url", "status", "body", "fetched_at")
    latest = first.groupBy("category").agg(
        F.max_by(F.struct("fetch_id", "url", "status", "body"), F.struct("fetched_at", "fetch_id")).alias("p"))
    parsed = with_once(latest, _v=F.try_parse_json(F.col("p.body")))
    paging = with_once(parsed, page_limit=_number(F.col("_v"), "$._metadata.limit"),
                       total_count=_number(F.col("_v"), "$._metadata.count"))
    limit, count = F.col("page_limit"), F.col("total_count")
    usable = (F.col("p.status") == 200) & limit.isNotNull() & count.isNotNull() & (limit != 0)
    n_pages = F.when(usable, F.when(count == 0, F.lit(0)).otherwise(F.ceil(count / limit))).cast("bigint")
    return paging.select("category", "p.fetch_id", "p.url", "p.status", "page_limit", "total_count",
                         n_pages.alias("n_pages"))


def page_plan(probe: DataFrame) -> DataFrame:
    """One row per expected page 1..n_pages of each category, with its URL."""
    n = F.col("n_pages")
    plan = probe.where(n >= 1).select(
        "category", F.col("url").alias("_base"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("page"))
    return plan.select("category", F.col("page").cast("int").alias("page"),
                       F.concat(F.col("_base"), F.lit("&page="), F.col("page").cast("string")).alias("url"))


def page_results(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """Each expected page with its latest landed row: fetch_id, fetched_at, status, ok, n_products, products.

    ``products`` is the page's product array (VARIANT elements) when ok.
    """
    landed = pages.where(F.col("page").isNotNull()).groupBy("category", "page").agg(
        F.max_by(F.struct("fetch_id", "status", "body", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("l"))
    joined = plan.join(landed, ["category", "page"], "left")
    parsed = with_once(joined, _products=F.try_variant_get(F.try_parse_json(F.col("l.body")), PRODUCTS_PATH,
                                                           "array<variant>"))
    products = F.col("_products")
    ok = F.coalesce((F.col("l.status") == 200) & products.isNotNull(), F.lit(False))
    return parsed.select(
        "category", "page", "url", F.col("l.fetch_id").alias("fetch_id"), F.col("l.fetched_at").alias("fetched_at"),
        F.col("l.status").alias("status"), ok.alias("ok"), F.when(ok, F.size(products)).alias("n_products"), F.when(ok, products).alias("products"))


def products(results: DataFrame, link_prefix: str = LINK_PREFIX, keep: Sequence[str] = ()) -> DataFrame:
    """One row per product of every good page: page, position, the page's columns ``keep`` and the 18 product columns."""
    rows = results.where(F.col("ok")).select(
        "category", "page", *keep, F.posexplode("products").alias("position", "p"))
    cols = []
    for name, path, typ in PRODUCT_COLUMNS:
        if name == "category":
            cols.append(F.col("category"))
        elif name == "link":
            cols.append(F.when(F.col("id").isNotNull(), F.concat(F.lit(link_prefix), F.col("id"))).alias("link"))
        else:
            cols.append(F.try_variant_get(F.col("p"), path, typ).alias(name))
    with_id = rows.withColumn("id", F.try_variant_get(F.col("p"), "$._id", "string"))
    return with_id.select("page", F.col("position").cast("int").alias("position"),
                          *keep, *cols)


def sales_by_owner(results: DataFrame) -> DataFrame:
    """Courses, tickets sold and their value at list price per owner.

    A course listed several times, in any category, counts once, as last listed; one without an id is its own.
    """
    order = ["fetched_at", "fetch_id", "position"]
    listed = products(results, keep=order[:2]).select("id", *order, "owner_name", "price", "sold_num")
    courses = latest_per_key(listed.where(F.col("id").isNotNull()), ["id"], order).union(listed.where(F.col("id").isNull()))
    tickets = F.coalesce("sold_num", F.lit(0).cast("bigint"))
    return courses.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("courses"), F.sum(tickets).alias("tickets"),
        F.sum(F.coalesce("price", F.lit(0.0)) * tickets).alias("list_value"))
