"""Aggregations.  Every one is a plain ``groupBy`` whose functions combine
map-side (count, sum, min, max, max_by), so a hot key is pre-aggregated in
each task before the shuffle and never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, scope: str, key: str, parent: str | None) -> DataFrame:
    """Keys occurring twice or more within their parent: scope, parent, key, n."""
    keys = [parent, key] if parent else [key]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return counted.select(F.lit(scope).alias("scope"),
                          (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent"),
                          F.col(key).alias("key"), "n")


def pivot_last(entries: DataFrame, keys, kind: str, value: str, order_cols, kinds) -> DataFrame:
    """Turn (kind, value) entries into one column per kind, the last entry
    of a kind in ``order_cols`` order winning (not summed).  Entries tied in
    that order are decided by the greater value, so the result is stable."""
    order = F.struct(*[F.col(c) for c in order_cols], F.col(value))
    aggs = [F.max_by(F.col(value), F.when(F.col(kind) == k, order)).alias(k) for k in kinds]
    return entries.groupBy(*keys).agg(*aggs)
