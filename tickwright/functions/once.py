"""Evaluate expensive expressions once per row.

Catalyst may copy a projected expression into every filter and projection
that reads it (predicate pushdown substitutes the expression for its alias),
and higher-order functions get no common-subexpression elimination.  Adding
the columns through a generator makes them plain attributes downstream, so a
JSON parse runs once per row however often its result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **cols: Column) -> DataFrame:
    """``df`` plus ``cols``, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
