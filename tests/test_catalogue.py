"""Catalogue paging edge cases on made-up pages."""

import datetime as dt
import json

import pytest

from tickwright.plans import catalogue

T = dt.datetime(2025, 7, 1, 2, 0, 0)


def product(i, **over):
    p = {"_id": f"c{i}", "uniquename": f"u{i}", "title": f" t{i}, \"q\"\n", "status": "PUBLISHED", "price": 100,
         "preOrderedPrice": 90.5, "averageRating": None, "numRating": 3, "owner": {"name": f"o{i}", "_id": "x"},
         "numSoldTickets": 1, "bookmarkCount": 2, "metaDescription": "課程", "coverImage": {"url": f"img{i}"},
         "incubateTime": "2023-01-07T06:00:00.000Z", "publishTime": "2024-06-09T08:00:00.000Z",
         "totalVideoLengthInSeconds": 10}
    p.update(over)
    return p


def page_body(limit, count, products):
    return json.dumps({"_metadata": {"limit": limit, "count": count, "offset": 0},
                       "data": {"courseData": {"products": products}}})


@pytest.fixture()
def folder(spark, scratch):
    # Made-up catalogue responses.
    rows = []
    fid = 0

    def add(cat, page, status, body, minutes=0):
        nonlocal fid
        fid += 1
        rows.append((fid, cat, page, f"https://api.example/search?groups={cat}", status, body,
                     T + dt.timedelta(minutes=minutes)))

    add("empty", None, 200, page_body(24, 0, []))
    add("nolimit", None, 200, page_body(0, 50, []))
    add("down", None, 503, "<html>503</html>")
    add("exact", None, 200, page_body(2, 4, [product(0)]))
    add("exact", 1, 200, page_body(2, 4, [product(1), product(2, owner=None)]))
    add("exact", 2, 200, page_body(2, 4, [product(2), product(3, _id=None)]))
    add("exact", 3, 200, page_body(2, 4, [product(9)]))          # beyond the page count: ignored
    add("plus", None, 500, "<html>500</html>", minutes=-5)      # an older failed probe
    add("plus", None, 200, page_body(2, 5, []))
    add("plus", 1, 200, page_body(2, 5, [product(4), {k: v for k, v in product(5).items() if k != "owner"}]))
    add("plus", 2, 500, "<html>500</html>")
    add("plus", 3, 429, '{"msg": "slow down"}')
    add("plus", 3, 200, page_body(2, 5, [product(6, coverImage=None)]), minutes=1)   # refetched later: good
    df = spark.createDataFrame(rows, "fetch_id long, category string, page int, url string, status int, body string, "
                                     "fetched_at timestamp")
    df.write.parquet(f"{scratch}/catalogue_pages.parquet")
    return scratch


def test_page_counts(spark, folder):
    got = {r.category: (r.page_limit, r.total_count, r.n_pages) for r in catalogue.page_count(spark, folder).collect()}
    assert got == {"empty": (24, 0, 0), "nolimit": (0, 50, None), "down": (None, None, None), "exact": (2, 4, 2),
                   "plus": (2, 5, 3)}
    pages = sorted((r.category, r.page, r.url) for r in catalogue.page_expand(spark, folder).collect())
    assert [(c, p) for c, p, _ in pages] == [("exact", 1), ("exact", 2), ("plus", 1), ("plus", 2), ("plus", 3)]
    assert pages[0][2].endswith("groups=exact&page=1")


def test_products_and_reports(spark, folder):
    prods = catalogue.ingest_catalogue(spark, folder).collect()
    ids = sorted(((r.category, r.id) for r in prods), key=repr)
    assert ids == sorted([("exact", "c1"), ("exact", "c2"), ("exact", "c2"), ("exact", None), ("plus", "c4"),
                          ("plus", "c5"), ("plus", "c6")], key=repr)
    by = {(r.category, r.id, r.owner_name): r for r in prods}
    assert ("exact", "c2", None) in by and ("plus", "c5", None) in by
    c6 = [r for r in prods if r.id == "c6"][0]
    assert c6.cover_image is None and c6.price == 100.0 and c6.link == "https://courses.example/courses/c6"
    assert c6.title == ' t6, "q"\n' and c6.average_rating is None and c6.video_length == 10.0
    assert [r.link for r in prods if r.id is None] == [None]
    dup = [(r.category, r.id, r.copies, r.first_page, r.last_page)
           for r in catalogue.catalogue_duplicate_courses(spark, folder).collect()]
    assert dup == [("exact", "c2", 2, 1, 2)]
    refetch = [(r.category, r.page, r.last_status) for r in catalogue.catalogue_refetch_plan(spark, folder).collect()]
    assert refetch == [("plus", 2, 500)]
    rep = {r.category: (r.expected_count, r.n_pages, r.pages_ok, r.pages_failed, r.products, r.distinct_ids)
           for r in catalogue.catalogue_load_report(spark, folder).collect()}
    assert rep["exact"] == (4, 2, 2, 0, 4, 2)
    assert rep["plus"] == (5, 3, 2, 1, 3, 3)
    assert rep["nolimit"] == (50, None, 0, 0, 0, 0)
