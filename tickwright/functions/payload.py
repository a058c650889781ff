"""Parse and validate price API bodies in the JVM.

A body is parsed once into Spark's VARIANT form, which keeps each JSON value's
type (text, integer, decimal, double, null).  That lets one expression check
the bar rules exactly -- text where text is required, integers that fit in 64
bits, numbers for prices -- and then read every value as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.once import with_once

# Bar fields of the price API and the JSON type each must have when present.
BAR_FIELD_KINDS = [
    ("date", "text"),
    ("stock_id", "text"),
    ("Trading_Volume", "integer"),
    ("Trading_money", "integer"),
    ("open", "number"),
    ("max", "number"),
    ("min", "number"),
    ("close", "number"),
    ("spread", "number"),
    ("Trading_turnover", "integer"),
]

_SPARK_TYPE = {"text": "string", "integer": "bigint", "number": "double"}
_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _json_type(v: Column) -> Column:
    """JSON type name of a variant value; NULL when the key is absent, VOID for JSON null."""
    return F.schema_of_variant(v)


def _field_ok(element: Column, name: str, kind: str) -> Column:
    t = _json_type(F.variant_get(element, f"$.{name}", "variant"))
    if kind == "text":
        return F.coalesce(t == F.lit("STRING"), F.lit(False))
    if kind == "integer":
        return t.isNull() | t.isin("VOID", "BIGINT")
    return t.isNull() | t.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _bar_ok(element: Column) -> Column:
    date_text = F.variant_get(element, "$.date", "string")
    ok = F.coalesce(date_text.rlike(_DATE_TEXT) & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull(),
                    F.lit(False))
    for name, kind in BAR_FIELD_KINDS:
        ok = ok & _field_ok(element, name, kind)
    return ok


def _bar_values(element: Column) -> Column:
    cols = []
    for name, kind in BAR_FIELD_KINDS:
        if name == "date":
            cols.append(F.to_date(F.variant_get(element, "$.date", "string"), "yyyy-MM-dd").alias("date"))
        else:
            cols.append(F.variant_get(element, f"$.{name}", _SPARK_TYPE[kind]).alias(name))
    return F.struct(*cols)


def parsed_body(body: Column) -> Column:
    """Variant of a body; NULL when the text is not JSON."""
    return F.try_parse_json(body)


def body_message(v: Column) -> Column:
    """The text ``msg`` field of a JSON object body, else NULL."""
    m = F.variant_get(v, "$.msg", "variant")
    return F.when(_json_type(m) == F.lit("STRING"), F.variant_get(v, "$.msg", "string"))


def price_payload(body: Column) -> Column:
    """struct<valid, msg, bars> for a price API body.

    ``valid`` is true when the body is a JSON object whose ``data`` is an array
    of bars, each with text ``date`` (yyyy-MM-dd, a real day) and ``stock_id``
    and every other present field of its JSON type.  ``bars`` holds the typed
    bars of a valid body in array order; JSON null stays null.
    """
    v = parsed_body(body)
    data = F.try_variant_get(v, "$.data", "array<variant>")
    valid = F.coalesce(data.isNotNull() & F.forall(data, _bar_ok), F.lit(False))
    bars = F.when(valid, F.transform(data, _bar_values))
    return F.struct(valid.alias("valid"), body_message(v).alias("msg"), bars.alias("bars"))


def with_price_payload(df: DataFrame, body: str = "body", out: str = "payload") -> DataFrame:
    """Add ``out`` = struct<valid, msg, bars> for the body column, as ``price_payload`` defines it.

    The body is parsed once and each stage (data array, validity, typed bars)
    is computed once per row: the optimizer would otherwise copy the parse into
    every filter and projection that reads the result.
    """
    d = with_once(df, _v=parsed_body(F.col(body)))
    d = with_once(d, _data=F.try_variant_get(F.col("_v"), "$.data", "array<variant>"), _msg=body_message(F.col("_v")))
    d = with_once(d, _valid=F.coalesce(F.col("_data").isNotNull() & F.forall(F.col("_data"), _bar_ok), F.lit(False)))
    d = with_once(d, _bars=F.when(F.col("_valid"), F.transform(F.col("_data"), _bar_values)))
    payload = F.struct(F.col("_valid").alias("valid"), F.col("_msg").alias("msg"), F.col("_bars").alias("bars"))
    return d.withColumn(out, payload).drop("_v", "_data", "_msg", "_valid", "_bars")
