"""Compare a DataFrame with what DuckDB makes of SQL over the same tables."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["symbol_markets", "price_requests", "price_responses", "stored_prices", "quote_updates",
          "bulk_price_rows", "margin_short_rows", "catalogue_pages"]


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        if np.isnan(v):
            return None
        return int(v) if float(v).is_integer() and abs(v) < 2 ** 53 else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, folder: str, sql: str):
    got = spark_df.toPandas()
    want = duck_frame(folder, sql)
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)
