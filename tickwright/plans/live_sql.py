"""SQL (DuckDB dialect) stating the result of the catalogue fetch when landed pages answer, used to test it."""

from tickwright.plans.catalogue_sql import CATALOGUE_BASE

LIVE_CATALOGUE_FETCH_SQL = CATALOGUE_BASE + """,
calls AS (
  SELECT DISTINCT category, CAST(NULL AS INTEGER) AS page FROM catalogue_pages WHERE category IS NOT NULL
  UNION ALL SELECT category, page FROM plan),
answers AS (
  SELECT category, page, status, body FROM catalogue_pages
  QUALIFY row_number() OVER (PARTITION BY category, page ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT c.category, c.page,
       'https://api.courses.example/api/products/search?category=COURSE&groups=' || c.category
         || coalesce('&page=' || CAST(c.page AS VARCHAR), '') AS url, CAST(a.status AS INTEGER) AS status, a.body
FROM calls c LEFT JOIN answers a ON c.category = a.category AND c.page IS NOT DISTINCT FROM a.page
"""
