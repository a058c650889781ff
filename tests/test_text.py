"""URL encoding, white space and strict cell parsers."""

import datetime as dt

from pyspark.sql import functions as F

from tickwright.functions.text import has_edge_space, parse_day, parse_double, parse_long, percent_encode, strip_space


def one(spark, col_fn, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col_fn(F.col("v")).alias("r")).first()["r"]


def test_percent_encoding(spark):
    assert one(spark, percent_encode, " 0066") == "%200066"
    assert one(spark, percent_encode, "a+b*c~d/é-._") == "a%2Bb%2Ac~d%2F%C3%A9-._"
    assert one(spark, percent_encode, None) == ""


def test_edge_space_is_unicode_aware(spark):
    assert one(spark, has_edge_space, "　0066")
    assert one(spark, has_edge_space, "0066 ")
    assert not one(spark, has_edge_space, "00 66")
    assert one(spark, strip_space, "　 0066\t") == "0066"


def test_long_rules(spark):
    assert one(spark, parse_long, "-12") == -12
    assert one(spark, parse_long, "9223372036854775807") == 2 ** 63 - 1
    for bad in ["9223372036854775808", "+1", "1.0", " 1", "", "1e3", None]:
        assert one(spark, parse_long, bad) is None


def test_double_rules(spark):
    assert one(spark, parse_double, "30.610000610351562") == 30.610000610351562
    assert one(spark, parse_double, "-1.5E3") == -1500.0
    assert one(spark, parse_double, "+2") == 2.0
    for bad in [".5", "5.", "1,000", "NaN", " 1.0", "", None]:
        assert one(spark, parse_double, bad) is None


def test_day_rules(spark):
    assert one(spark, parse_day, "2024-02-29") == dt.date(2024, 2, 29)
    assert one(spark, parse_day, "2024-01-02 00:00:00") == dt.date(2024, 1, 2)
    for bad in ["2024-02-30", "30/01/2024", "N/A", "2024-01-02 25:00:00", "2024-01-02T00:00:00", " 2024-01-02", "",
                None]:
        assert one(spark, parse_day, bad) is None


def test_empty_symbol_text_refuses_only_the_strict_check(spark):
    from tickwright.operators.bulk import violations
    # Made-up bulk line whose symbol cell is empty text rather than missing.
    line = spark.createDataFrame([("f.csv", 2, "", "1", "1", "1", "1.0", "1.0", "1.0", "1.0", "0", "2024-01-02")],
                                 "file_name string, line_no long, StockID string, TradeVolume string, "
                                 "Transaction string, TradeValue string, Open string, Max string, Min string, "
                                 "Close string, Change string, Date string")
    assert [(r.column_name, r.problem) for r in violations(line).collect()] == [("StockID", "empty")]
    assert violations(line, text_may_be_empty=True).count() == 0
