"""Quality rules whose cutoffs are set on labelled documents so that good ones are rarely rejected.

Each rule rejects documents with too high a signal, such as the share of repeated words.  A cutoff is the
lowest value at which an exact binomial bound still shows, at the chosen confidence, that the rule rejects at
most its part of the allowed share of good documents.  Bounds hold for every rule in every stratum at once:
the error probability is divided by their number.  All work is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickwright.llm.shared import saved

WHITE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
#: Strata by language; documents in others form one more.
LANGUAGES = ("de", "en", "es", "fr")
#: Signals are compared in steps of 1/STEPS.
STEPS = 1000
RULES = ("symbols", "repeated_words", "repeated_lines", "capitals")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words in windows of ``width`` words that the text holds twice or more.

    Windows are sorted by a 64-bit hash within the row, so equal ones stand side by side.
    """
    windows = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash"), i.alias("at"))))

    def covered(sorted_windows: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(sorted_windows, i)["hash"] == F.get(sorted_windows, j)["hash"], F.lit(False))
        repeated = F.filter(F.transform(sorted_windows, lambda w, i: F.when(same(i, i - 1) | same(i, i + 1), w["at"])), F.isnotnull)
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda at: F.array(*(at + k for k in range(width)))))))

    return F.when(F.size(words) < width, 0).otherwise(bound(windows, covered))


def text_signals(text: Column) -> Column:
    """Counts of a text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    visible = F.translate(text, WHITE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != "")
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_window_words(words).cast("long").alias("n_repeat_words"))
    of_words = bound(F.array_remove(F.split(text, "[ \t-\r]+"), ""), counts)
    return F.struct(
        of_words["n_words"].alias("n_words"), of_words["n_repeat_words"].alias("n_repeat_words"),
        F.char_length(visible).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(lines, F.size).cast("long").alias("n_lines"),
        (F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"))


def base_failed(signals: Column, least_words: int = 50) -> Column:
    """Too short, or over half of the words in repeated windows."""
    return (signals["n_words"] < least_words) | (100 * signals["n_repeat_words"] > 50 * signals["n_words"])


def rule_values(signals: Column) -> Column:
    """Each rule's signal in steps from 0 to STEPS, as an array in the order of RULES."""
    share = lambda part, whole: F.floor(STEPS * F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0))).cast("int")
    return F.array(share(signals["n_symbols"], signals["word_chars"]), share(signals["n_repeat_words"], signals["n_words"]),
                   share(signals["n_dup_lines"], signals["n_lines"]), share(signals["n_capitals"], signals["word_chars"]))


def stratum(language: Column) -> Column:
    return F.when(language.isin(*LANGUAGES), language).otherwise("other")


def allowed_rejections(n: Column, risk: float, error: float) -> Column:
    """The greatest k for which k or fewer of n good documents would be rejected with probability ``error`` at most,
    were the true share ``risk`` or more; -1 if there is none.

    Sums the binomial distribution from 0 up, in logarithms, until the sum exceeds ``error``.
    """
    start = F.struct((n * F.log1p(F.lit(-risk))).alias("log_p"), F.lit(0.0).alias("total"), F.lit(-1).alias("k"))

    def step(state: Column, i: Column) -> Column:
        total = state["total"] + F.exp(state["log_p"])
        following = state["log_p"] + F.log((n - i) / (i + 1)) + F.log(F.lit(risk / (1 - risk)))
        return F.struct(following.alias("log_p"), total.alias("total"), F.when(total <= error, i).otherwise(state["k"]).cast("int").alias("k"))

    return F.aggregate(F.sequence(F.lit(0), F.floor(n * risk).cast("int")), start, step, lambda s: s["k"])


def cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """One row per stratum with the cutoff of each rule, from good labelled documents (stratum, values).

    A rule rejects values above its cutoff.  Values are counted before anything is ordered, so the ordered
    part has at most STEPS + 1 rows per rule and stratum.  A stratum with too few documents gets no cutoff.
    """
    tests = len(RULES) * (len(LANGUAGES) + 1)
    counted = good.select("stratum", F.posexplode("values").alias("rule", "value")).groupBy("stratum", "rule", "value").count()
    by_rule = Window.partitionBy("stratum", "rule")
    above = F.coalesce(F.sum("count").over(by_rule.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summed = counted.select("stratum", "rule", "value", above.alias("above"), F.sum("count").over(by_rule).alias("n"))
    within = summed.where(F.col("above") <= allowed_rejections(F.col("n"), risk / len(RULES), error / tests))
    lowest = within.groupBy("stratum", "rule").agg(F.min("value").alias("cutoff"))
    return lowest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judged(docs: DataFrame, labels: DataFrame, carry: Column, text: str = "text", language: str = "lang", id_column: str = "doc_id",
           risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """(carry, signals, base_failed, kept) for every document.

    ``labels`` (id, quality) marks good documents with 1; these set the cutoffs.  At most the share ``risk`` of
    good documents that pass the base rules is rejected in each stratum, with probability 1 - ``error`` for all
    strata together.  Null texts count as empty and fail the base rules; repeated rows are judged alike.
    """
    measured = saved(docs.select(carry.alias("carry"), F.col(id_column).alias("id"), stratum(F.col(language)).alias("stratum"),
                                 text_signals(F.col(text)).alias("signals")), "text_signals")
    values = measured.select("*", base_failed(F.col("signals")).alias("base_failed"), rule_values(F.col("signals")).alias("values"))
    good = labels.where("quality = 1").select(F.col(id_column).alias("id")).distinct()
    limits = cutoffs(values.where(~F.col("base_failed")).select("id", "stratum", "values").join(good, "id", "left_semi"), risk, error)
    # At most one short row for each of the fixed strata.
    compared = values.join(F.broadcast(limits), "stratum", "left")
    exceeds = F.exists(F.sequence(F.lit(0), F.lit(len(RULES) - 1)),
                       lambda r: F.coalesce(F.get(F.col("values"), r) > F.element_at("cutoffs", r), F.lit(False)))
    return compared.select("carry", "signals", "base_failed", (~F.col("base_failed") & ~exceeds).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", language: str = "lang", **options) -> DataFrame:
    """The documents that pass all rules, with all their columns.

    Rows wait beside the signals of their texts until the cutoffs are known, so no text is shuffled.
    """
    return judged(docs, labels, F.struct("*"), text, language, **options).where("kept").select("carry.*")
