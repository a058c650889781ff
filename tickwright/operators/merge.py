"""Last-write-wins selection and keyed merges.

``latest_per_key`` uses ``max_by`` in an aggregation rather than a ranking
window: Spark combines each map partition's rows per key before the shuffle,
so a key holding a large share of the rows still sends one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per distinct ``keys``, the row that is last by ``order`` (compared as a tuple).

    All columns of ``df`` are kept, in their original order.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_last")
    )
    return picked.select(*keys, "_last.*").select(*df.columns)


def upsert_merge(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: incoming rows replace whole target rows with the same key.

    ``incoming`` must already hold one row per key.  Target rows whose key is
    not incoming stay unchanged; nulls in incoming rows replace values.
    """
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
