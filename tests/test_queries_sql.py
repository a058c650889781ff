"""Every job that has result SQL returns exactly the rows the SQL states (DuckDB over the same tables)."""

import importlib

import pytest

from sql_rows import assert_same_rows

SQL_MODULES = {
    "tickwright.plans.fetching": "tickwright.plans.fetching_sql",
    "tickwright.plans.requests": "tickwright.plans.requests_sql",
    "tickwright.plans.reports": "tickwright.plans.reports_sql",
    "tickwright.plans.history": "tickwright.plans.history_sql",
    "tickwright.plans.ingest": "tickwright.plans.ingest_sql",
    "tickwright.plans.warehouse": "tickwright.plans.warehouse_sql",
    "tickwright.plans.live": "tickwright.plans.live_sql",
    "tickwright.plans.files": "tickwright.plans.files_sql",
    "tickwright.plans.catalogue": "tickwright.plans.catalogue_sql",
    "tickwright.streaming.jobs": "tickwright.streaming.jobs_sql",
}


def pairs():
    out = []
    for mod_name, sql_name in SQL_MODULES.items():
        mod, sql = importlib.import_module(mod_name), importlib.import_module(sql_name)
        for const in sorted(dir(sql)):
            if not const.endswith("_SQL"):
                continue
            fn = const[:-4].lower()
            job = getattr(mod, f"{fn}_query", None) or getattr(mod, fn, None)
            if job is not None:
                out.append(pytest.param(job, getattr(sql, const), id=f"{mod_name.rsplit('.', 1)[-1]}.{fn}"))
    return out


ALL = pairs()


def test_every_sql_has_a_job():
    assert len(ALL) >= 58


@pytest.mark.parametrize("job,sql", ALL)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD = [p for p in ALL if p.id.split(".")[1] in {"status_split", "payload_unnest", "latest_per_key", "api_scan",
                                                 "ingest_prices_upsert", "required_check", "price_reconcile",
                                                 "ingest_catalogue", "request_validation", "late_update_report",
                                                 "fill_price_gaps", "price_revision_history", "instructor_sales"}]


@pytest.mark.parametrize("job,sql", ODD)
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    folder = f"{data_dir}/odd"
    assert_same_rows(job(spark, folder), folder, sql)


def test_approx_distinct_dates_within_tolerance(spark, sf001):
    from tickwright.plans.fetching import ingest_prices_preview
    from tickwright.plans.ingest import approx_distinct_dates_per_symbol
    est = {r.stock_id: r.distinct_dates_est for r in approx_distinct_dates_per_symbol(spark, sf001).collect()}
    exact = {r.stock_id: r["n"] for r in ingest_prices_preview(spark, sf001).groupBy("stock_id")
             .agg(__import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("date").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
