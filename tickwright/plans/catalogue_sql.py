"""SQL (DuckDB dialect) stating the results of the course catalogue jobs, used to test them."""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

CATALOGUE_BASE = f"""
WITH probe AS (
  SELECT category, fetch_id, url, status, body FROM catalogue_pages WHERE page IS NULL
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY fetched_at DESC, fetch_id DESC) = 1),
meta AS (
  SELECT category, url, status,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$._metadata.limit') END IN {_NUM}
         THEN CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$._metadata.limit') AS BIGINT) END AS page_limit,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$._metadata.count') END IN {_NUM}
         THEN CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$._metadata.count') AS BIGINT) END AS total_count
  FROM probe),
counted AS (
  SELECT *, CASE WHEN status = 200 AND page_limit IS NOT NULL AND total_count IS NOT NULL AND page_limit <> 0
                 THEN CASE WHEN total_count = 0 THEN 0 ELSE CAST(ceil(total_count / page_limit) AS BIGINT) END
            END AS n_pages
  FROM meta),
plan AS (
  SELECT category, CAST(p.page AS INTEGER) AS page, url || '&page=' || CAST(p.page AS VARCHAR) AS url
  FROM counted, LATERAL (SELECT unnest(range(1, n_pages + 1)) AS page) p WHERE n_pages >= 1),
landed AS (
  SELECT category, page, fetch_id, status, body, fetched_at FROM catalogue_pages WHERE page IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category, page ORDER BY fetched_at DESC, fetch_id DESC) = 1),
results AS (
  SELECT p.category, p.page, p.url, l.fetch_id, l.status,
    coalesce(l.status = 200 AND CASE WHEN json_valid(l.body) THEN json_type(l.body, '$.data.courseData.products') END = 'ARRAY', false) AS ok,
    l.body
  FROM plan p LEFT JOIN landed l ON p.category = l.category AND p.page = l.page),
prods AS (
  SELECT category, page, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS e
  FROM (SELECT category, page, CASE WHEN ok THEN json_extract(body, '$.data.courseData.products[*]') END AS items FROM results WHERE ok)),
flat AS (
  SELECT category, page, position, e->>'$._id' AS id, e->>'$.uniquename' AS uniquename, e->>'$.title' AS title,
    e->>'$.status' AS status,
    CASE WHEN e->>'$._id' IS NOT NULL THEN 'https://courses.example/courses/' || (e->>'$._id') END AS link,
    try_cast(e->>'$.price' AS DOUBLE) AS price, try_cast(e->>'$.preOrderedPrice' AS DOUBLE) AS preordered_price,
    try_cast(e->>'$.averageRating' AS DOUBLE) AS average_rating, try_cast(e->>'$.numRating' AS BIGINT) AS num_rating,
    e->>'$.owner.name' AS owner_name, try_cast(e->>'$.numSoldTickets' AS BIGINT) AS sold_num,
    try_cast(e->>'$.bookmarkCount' AS BIGINT) AS bookmark_count, e->>'$.metaDescription' AS meta_description,
    e->>'$.coverImage.url' AS cover_image, e->>'$.incubateTime' AS incubate_time,
    e->>'$.publishTime' AS publish_time, try_cast(e->>'$.totalVideoLengthInSeconds' AS DOUBLE) AS video_length
  FROM prods)
"""

PAGE_COUNT_SQL = CATALOGUE_BASE + "SELECT category, page_limit, total_count, n_pages FROM counted"

PAGE_EXPAND_SQL = CATALOGUE_BASE + "SELECT category, page, url FROM plan"

PAGED_API_SCAN_SQL = CATALOGUE_BASE + """
SELECT category, page, fetch_id, status, ok,
       CASE WHEN ok THEN CAST(json_array_length(CASE WHEN ok THEN body END, '$.data.courseData.products') AS INTEGER) END AS n_products
FROM results
"""

COURSE_LINK_SQL = CATALOGUE_BASE + "SELECT category, page, position, id, link FROM flat"

JSON_FIELD_SQL = CATALOGUE_BASE + "SELECT category, page, position, owner_name, cover_image FROM flat"

INGEST_CATALOGUE_SQL = CATALOGUE_BASE + """
SELECT id, category, uniquename, title, status, link, price, preordered_price, average_rating, num_rating,
       owner_name, sold_num, bookmark_count, meta_description, cover_image, incubate_time, publish_time, video_length
FROM flat
"""

CATALOGUE_LOAD_REPORT_SQL = CATALOGUE_BASE + """
SELECT c.category, c.total_count AS expected_count, c.n_pages,
       (SELECT count(*) FROM results r WHERE r.category = c.category AND r.ok) AS pages_ok,
       coalesce(c.n_pages, 0) - (SELECT count(*) FROM results r WHERE r.category = c.category AND r.ok) AS pages_failed,
       (SELECT count(*) FROM flat f WHERE f.category = c.category) AS products,
       (SELECT count(DISTINCT id) FROM flat f WHERE f.category = c.category) AS distinct_ids
FROM counted c
"""

CATALOGUE_DUPLICATE_COURSES_SQL = CATALOGUE_BASE + """
SELECT category, id, count(*) AS copies, min(page) AS first_page, max(page) AS last_page
FROM flat WHERE id IS NOT NULL GROUP BY category, id HAVING count(*) > 1
"""

CATALOGUE_REFETCH_PLAN_SQL = CATALOGUE_BASE + """
SELECT category, page, url, status AS last_status FROM results WHERE NOT ok
"""

INSTRUCTOR_SALES_SQL = CATALOGUE_BASE + """,
listed AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.id ORDER BY l.fetched_at DESC, l.fetch_id DESC, f.position DESC) AS n
  FROM flat f JOIN landed l ON f.category = l.category AND f.page = l.page)
SELECT owner_name, count(*) AS courses, CAST(sum(coalesce(sold_num, 0)) AS BIGINT) AS tickets,
       sum(coalesce(price, 0) * coalesce(sold_num, 0)) AS list_value
FROM listed WHERE id IS NULL OR n = 1 GROUP BY owner_name
"""
