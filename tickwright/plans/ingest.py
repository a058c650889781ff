"""Price ingest jobs that store data: append, keyed upsert, per-symbol CSV export.

Every job lands the final response of each request once, then derives the
accepted bars, the rejects table and the files from that landed copy.  A
failed request only adds a reject; it never stops the other requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.attempts import accepted_bars
from tickwright.operators.merge import latest_per_key
from tickwright.operators.requests import route_markets
from tickwright.plans.fetching import REJECT_COLUMNS, fetch_verdicts, land_fetches, latest_bars, verdicts_of
from tickwright.schemas import API_KEY, API_NAMES, API_SCHEMA, API_VALUE_NAMES, PRICE_POINT_SCHEMA
from tickwright.sinks.csv_export import export_by_key, read_export
from tickwright.sinks.tables import TableSpace
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

PRICE_TABLE = "daily_prices"
KEYED_PRICE_TABLE = "daily_prices_keyed"
REJECTS_TABLE = "price_rejects"
PRICE_POINT_TABLE = "price_points"
MARKETS = ("twse", "tpex", "default")


class PriceIngest:
    """One run of the price ingest: lands fetches once and stores what they yield.

    Tables and exports go to ``out``, where later runs add to them; without it each run has a folder of its own.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str, requests: DataFrame | None = None,
                 out: str | None = None):
        self.spark = spark
        self.out = job_folder(spark, job)
        self.lasting = out or self.out
        self.space = TableSpace(spark, f"{self.lasting}/tables")
        reqs = requests if requests is not None else read_table(spark, folder, "price_requests")
        verdicts = fetch_verdicts(reqs, read_table(spark, folder, "price_responses"))
        self.landed = land_fetches(spark, verdicts, f"{self.out}/fetches")

    def bars(self) -> DataFrame:
        return accepted_bars(self.landed)

    def store_rejects(self) -> None:
        rejects = self.landed.where(~F.col("accepted")).select(*REJECT_COLUMNS)
        self.space.create_if_absent(REJECTS_TABLE, rejects.schema)
        self.space.append(REJECTS_TABLE, rejects)

    def append(self) -> DataFrame:
        """Append every accepted bar to the price table, created if absent; returns the rows of this run."""
        self.space.create_if_absent(PRICE_TABLE, API_SCHEMA)
        bars = self.bars().select(*API_NAMES)
        self.space.append(PRICE_TABLE, bars)
        self.store_rejects()
        return bars

    def export_latest(self) -> str:
        """One CSV per requested symbol with the bars of its last accepted response, in array order."""
        path = f"{self.lasting}/export"
        export_latest_responses(self.landed, path)
        return path

    def upsert(self, target: DataFrame) -> DataFrame:
        """Seed the keyed table from ``target`` if it is new, then upsert the latest incoming bar per key."""
        self.space.create_filled(KEYED_PRICE_TABLE, target.select(*API_NAMES), API_SCHEMA, partition_by=["date"])
        winners = latest_bars(self.bars()).select(*API_NAMES)
        self.space.upsert(KEYED_PRICE_TABLE, winners, API_KEY, "date", f"{self.out}/staging")
        self.store_rejects()
        return self.space.read(KEYED_PRICE_TABLE).select(*API_NAMES)


def export_latest_responses(landed: DataFrame, path: str) -> None:
    """Replace each requested symbol's CSV with the bars of its last accepted answer.

    The last answer is picked per symbol by (fetch time, request_id); a last
    answer without bars leaves a header-only file.
    """
    accepted = landed.where(F.col("accepted") & F.col("data_id").isNotNull())
    last = latest_per_key(accepted.select("data_id", "fetched_at", "request_id"), ["data_id"],
                          ["fetched_at", "request_id"])
    bars = accepted_bars(landed).join(last.select("request_id"), "request_id", "left_semi")
    export_by_key(bars, last, "data_id", ["pos"], API_NAMES, path)


def ingest_prices_append(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append every accepted bar to the price table and export one CSV per requested symbol."""
    run = PriceIngest(spark, folder, "ingest_prices_append", out=out)
    appended = run.append()
    run.export_latest()
    return appended


def ingest_market_prices(spark: SparkSession, folder: str, market: str, out: str | None = None) -> DataFrame:
    """The append ingest for the requests of one market (twse, tpex or default) only."""
    reqs = route_markets(read_table(spark, folder, "price_requests"), read_table(spark, folder, "symbol_markets"))
    mine = reqs.where(F.col("market") == market).drop("market")
    run = PriceIngest(spark, folder, f"ingest_market_prices/{market}", mine, out=out)
    return run.append().select(F.lit(market).alias("market"), *API_NAMES)


def ingest_all_markets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the per-market append ingest for every market, as separate loads into one price table, and list their rows."""
    out = out or job_folder(spark, "ingest_market_prices")
    rows = None
    for m in MARKETS:
        part = ingest_market_prices(spark, folder, m, out=out)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def ingest_prices_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the latest fetched bar per (stock_id, date) into the keyed price table."""
    run = PriceIngest(spark, folder, "ingest_prices_upsert", out=out)
    return run.upsert(read_table(spark, folder, "stored_prices"))


def export_prices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one CSV per requested symbol and read the files back with line numbers."""
    run = PriceIngest(spark, folder, "export_prices", out=out)
    return read_export(spark, run.export_latest(), API_SCHEMA, "data_id")


def append_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch, split, unnest and append, then list the tables and count stored rows per symbol."""
    run = PriceIngest(spark, folder, "append_load_check")
    run.append()
    if PRICE_TABLE not in run.space.tables():
        raise RuntimeError(f"table {PRICE_TABLE} missing after the load")
    return run.space.read(PRICE_TABLE).groupBy("stock_id").agg(F.count(F.lit(1)).alias("cnt"))


def approx_distinct_dates_per_symbol(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct days per symbol in the appended rows."""
    bars = accepted_bars(verdicts_of(spark, folder))
    return bars.groupBy("stock_id").agg(
        F.approx_count_distinct("date", rsd).cast("double").alias("distinct_dates_est"))


def append_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days appended more than once, with how many distinct versions they have."""
    bars = accepted_bars(verdicts_of(spark, folder)).select(*API_NAMES)
    versions = bars.groupBy(*API_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("stock_id", "date").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per.where(F.col("copies") > 1)


def verify_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: rows before, distinct incoming days, replaced and new keys, rows after the upsert."""
    run = PriceIngest(spark, folder, "verify_load_counts")
    stored = read_table(spark, folder, "stored_prices")
    after = run.upsert(stored)
    incoming = run.bars().select("stock_id", "date").distinct()
    marked = incoming.join(stored.select("stock_id", "date").withColumn("_old", F.lit(1)), API_KEY, "left")
    inc = marked.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("incoming_dates"),
        F.count(F.col("_old")).alias("replaced_keys"))
    before = stored.groupBy("stock_id").agg(F.count(F.lit(1)).alias("rows_before"))
    rows_after = after.groupBy("stock_id").agg(F.count(F.lit(1)).alias("rows_after"))
    z = F.lit(0).cast("bigint")
    joined = before.join(inc, "stock_id", "full").join(rows_after, "stock_id", "full")
    return joined.select(
        "stock_id", F.coalesce("rows_before", z).alias("rows_before"),
        F.coalesce("incoming_dates", z).alias("incoming_dates"),
        F.coalesce("replaced_keys", z).alias("replaced_keys"),
        (F.coalesce("incoming_dates", z) - F.coalesce("replaced_keys", z)).alias("new_keys"),
        F.coalesce("rows_after", z).alias("rows_after"))


def upsert_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows an upsert would change, naming the changed columns, with close before and after."""
    winners = latest_bars(accepted_bars(verdicts_of(spark, folder))).select(*API_NAMES)
    stored = read_table(spark, folder, "stored_prices")
    old = stored.select(*API_KEY, *[F.col(c).alias(f"_old_{c}") for c in API_VALUE_NAMES])
    joined = winners.join(old, API_KEY, "inner")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in API_VALUE_NAMES]),
                       lambda x: x.isNotNull())
    return (joined.select("stock_id", "date", changed.alias("changed"), F.col("_old_close").alias("old_close"),
                          F.col("close").alias("new_close"))
            .where(F.size("changed") > 0))


def upsert_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the price-correction feed into a keyed (stock_id, date, price) table; largest seq wins."""
    out = job_folder(spark, "upsert_price_points")
    space = TableSpace(spark, f"{out}/tables")
    space.create_if_absent(PRICE_POINT_TABLE, PRICE_POINT_SCHEMA, partition_by=["date"])
    feed = read_table(spark, folder, "quote_updates").select("stock_id", "date", "price", "seq")
    winners = latest_per_key(feed, ["stock_id", "date"], ["seq"]).select("stock_id", "date", "price")
    space.upsert(PRICE_POINT_TABLE, winners, ["stock_id", "date"], "date", f"{out}/staging")
    return space.read(PRICE_POINT_TABLE).select("stock_id", "date", "price")
