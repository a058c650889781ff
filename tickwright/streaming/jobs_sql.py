"""SQL (DuckDB dialect) stating the results of the streaming jobs: each equals its batch counterpart."""

from tickwright.plans.fetching_sql import FETCH_VERDICTS
from tickwright.plans.ingest_sql import (
    APPEND_LOAD_CHECK_SQL, INGEST_PRICES_APPEND_SQL, INGEST_PRICES_UPSERT_SQL, UPSERT_PRICE_POINTS_SQL)

INCREMENTAL_REFRESH_SQL = INGEST_PRICES_UPSERT_SQL

SCHEDULED_APPEND_REFRESH_SQL = INGEST_PRICES_APPEND_SQL

STREAMING_SYMBOL_COUNTS_SQL = APPEND_LOAD_CHECK_SQL

STREAMING_QUOTE_UPSERT_SQL = UPSERT_PRICE_POINTS_SQL

STREAMING_REJECT_LOG_SQL = FETCH_VERDICTS + """
SELECT request_id,
       CASE WHEN outcome <> 'answered' THEN outcome WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason,
       status, coalesce(body_msg, error) AS msg
FROM verdicts WHERE NOT accepted
"""
