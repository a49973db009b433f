"""Operators that depend on row order.

Windows are never partitioned by a key that can hold an unbounded share of
the data.  ``previous_in_order`` windows over (key, time bucket) - a bucket
of one key holds at most as many rows as the feed delivers in that span - and
links buckets through the first row of each, so that step grows with the
number of buckets, not the number of rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, keys, order_cols, value: str, bucket: str,
                      out: str = "prev") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``keys`` in
    ``order_cols`` order (null for the first).

    ``bucket`` is a column that never decreases along ``order_cols`` within a
    key (for example the week of the fetch time); it bounds each window
    partition.  Rows with a null key have a previous row only in their bucket.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = df.withColumns({
        out: F.lag(value).over(w),
        "__first": F.row_number().over(w) == 1,
        "__last": F.last(value).over(whole),
    })
    # Only the first row of a bucket looks back beyond it.  A union, unlike a
    # join, lets both parts read the same shuffle of ``df``.
    inside = local.filter(~F.col("__first"))
    firsts = local.filter(F.col("__first")).withColumn(out, F.when(
        reduce(and_, [F.col(k).isNotNull() for k in keys]),
        F.lag("__last").over(Window.partitionBy(*keys).orderBy(bucket))))
    return inside.unionByName(firsts).drop("__first", "__last")


def dedupe_ordered(df: DataFrame, keys, order: str, keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) in ``order``.  Uses an aggregate,
    not a window, so a hot key is reduced map-side before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    pick = F.min_by if keep == "first" else F.max_by
    return (df.groupBy(*keys).agg(pick(row, F.col(order)).alias("__row"))
            .select(*keys, "__row.*"))


def fold_cells(cells: DataFrame, group, pos: str, value: str, width: int) -> DataFrame:
    """Cut a flat run of cells into records of ``width`` cells, dropping an
    incomplete tail.  Output: group columns, ``record`` index and ``cells``
    array in order."""
    rec = (cells.withColumn("record", F.floor(F.col(pos) / width).cast("int"))
           .withColumn("__slot", (F.col(pos) % width).cast("int")))
    out = rec.groupBy(*group, "record").agg(
        F.array_sort(F.collect_list(F.struct("__slot", value))).alias("__cells"))
    out = out.filter(F.size("__cells") == width)
    return out.select(*group, "record", F.transform("__cells", lambda c: c[value]).alias("cells"))
