"""Price request tables: fan-out, market routing, URLs, coalescing, validation and ranking.

Requests are rows, so planning a fetch is ordinary DataFrame work.  Small
dimension tables such as the market list are joined without hints: the
optimizer and adaptive execution broadcast them only when their measured size
is under the broadcast threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.text import has_edge_space, percent_encode, strip_space

DEFAULT_MARKET = "default"
API_URL = "https://api.market-data.example/v4/data"


def fan_out(symbols: DataFrame, dataset: str, windows: Sequence[tuple[dt.date, dt.date]],
            symbol_col: str = "stock_id") -> DataFrame:
    """One request per symbol and inclusive (start, end) window.

    The windows are a literal array exploded on each symbol row, so there is
    no join and no shuffle.
    """
    arr = F.array(*[F.struct(F.lit(s).cast("date").alias("start_date"), F.lit(e).cast("date").alias("end_date"))
                    for s, e in windows])
    return symbols.select(F.lit(dataset).alias("dataset"), F.col(symbol_col).alias("data_id"),
                          F.explode(arr).alias("w")).select("dataset", "data_id", "w.start_date", "w.end_date")


def route_markets(requests: DataFrame, markets: DataFrame, symbol_col: str = "data_id") -> DataFrame:
    """Add ``market``: the listed market of the exact symbol, else the default market."""
    m = markets.select(F.col("stock_id").alias("_sym"), F.col("market").alias("_market"))
    joined = requests.join(m, requests[symbol_col] == m["_sym"], "left")
    return joined.withColumn("market", F.coalesce(F.col("_market"), F.lit(DEFAULT_MARKET))).drop("_sym", "_market")


def request_url(dataset: str = "dataset", data_id: str = "data_id", start: str = "start_date",
                end: str = "end_date", base: str = API_URL) -> F.Column:
    """The API URL of a request, every query value percent-encoded."""
    def day(c: str) -> F.Column:
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.concat(
        F.lit(f"{base}?dataset="), percent_encode(F.col(dataset)),
        F.lit("&data_id="), percent_encode(F.col(data_id)),
        F.lit("&start_date="), percent_encode(day(start)),
        F.lit("&end_date="), percent_encode(day(end)))


def export_file_name(dataset: str = "dataset", data_id: str = "data_id") -> F.Column:
    """``<dataset>_<data_id>.csv``; null when the symbol is null."""
    return F.when(F.col(data_id).isNotNull(),
                  F.concat(F.coalesce(F.col(dataset), F.lit("")), F.lit("_"), F.col(data_id), F.lit(".csv")))


REQUEST_KEY = ["dataset", "data_id", "start_date", "end_date"]


def coalesce_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (dataset, data_id, start_date, end_date), nulls equal.

    A repeated request is combined map-side before the shuffle, so a window
    requested very often stays cheap.
    """
    return requests.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("first_request_id"),
    )


def request_problems(requests: DataFrame) -> DataFrame:
    """Requests that cannot be served as written, with their problems in a fixed order."""
    sym = F.col("data_id")
    checks = F.array(
        F.when(sym.isNull() | (sym == ""), F.lit("no_symbol")),
        F.when(has_edge_space(sym), F.lit("padded_symbol")),
        F.when(F.col("start_date").isNull(), F.lit("no_start")),
        F.when(F.col("start_date") > F.col("end_date"), F.lit("reversed_window")),
    )
    problems = F.filter(checks, lambda x: x.isNotNull())
    return (requests.select("request_id", problems.alias("problems"))
            .where(F.size("problems") > 0))


def near_miss_symbols(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Unlisted requested symbols that match a listed one after trimming and upper-casing."""
    listed = markets.select(F.col("stock_id").alias("listed_as"))
    counts = requests.where(F.col("data_id").isNotNull()).groupBy("data_id").agg(F.count(F.lit(1)).alias("requests"))
    unlisted = counts.join(listed, counts["data_id"] == listed["listed_as"], "left_anti")
    normal = unlisted.withColumn("_normal", F.upper(strip_space(F.col("data_id"))))
    return (normal.join(listed, normal["_normal"] == listed["listed_as"], "inner")
            .select("data_id", "listed_as", "requests"))


def top_requested(requests: DataFrame, k: int) -> DataFrame:
    """The ``k`` most requested symbols, ranked by count then symbol.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its best ``k`` and only those meet in one task.
    """
    counts = requests.where(F.col("data_id").isNotNull()).groupBy("data_id").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("data_id").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "data_id", "requests")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("requests").desc(), F.col("data_id").asc())


def refresh_windows(markets: DataFrame, stored: DataFrame, dataset: str, first: dt.date,
                    end: dt.date) -> DataFrame:
    """One request per listed symbol for the days after its last stored bar, up to ``end``."""
    last = stored.groupBy("stock_id").agg(F.max("date").alias("_last"))
    start = F.coalesce(F.date_add(F.col("_last"), 1), F.lit(first).cast("date"))
    plan = (markets.join(last, "stock_id", "left")
            .select(F.lit(dataset).alias("dataset"), F.col("stock_id").alias("data_id"),
                    start.alias("start_date"), F.lit(end).cast("date").alias("end_date"), "market"))
    return plan.where(F.col("start_date") <= F.col("end_date"))
