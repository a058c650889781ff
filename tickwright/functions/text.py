"""Text helpers as JVM column expressions: URL encoding, white space, strict number and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex class.
WHITE_SPACE_CLASS = "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TIME_AFTER_DAY = r"^( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def percent_encode(c: Column) -> Column:
    """RFC 3986 encoding: letters, digits and ``-._~`` stay; other UTF-8 bytes become ``%XX``.

    A null value encodes as the empty string.
    """
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.coalesce(e, F.lit(""))


def has_edge_space(c: Column) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return c.rlike(f"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def parse_long(c: Column) -> Column:
    """A 64-bit integer when the text is an optional minus and digits that fit; else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """The nearest double when the text is a decimal number (sign, digits, fraction, exponent); else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_day(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A date when the text is a real day in ``fmt``, optionally followed by `` HH:mm:ss``; else null.

    ``fmt`` is a pattern of fixed width, such as ``dd/MM/yyyy``.
    """
    text = F.substring(c, 1, len(fmt))
    day = F.try_to_date(text, fmt)
    as_written = F.date_format(day, fmt) == text
    return F.when(as_written & F.substring(c, len(fmt) + 1, 1 << 30).rlike(TIME_AFTER_DAY), day)
