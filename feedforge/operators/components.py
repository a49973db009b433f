"""Connected components of a graph given as links, and what belongs to each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedforge.storage import materialize


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (long columns ``a``, ``b``);
    nodes have equal roots exactly when they are connected.

    Each pass merges every node into its neighbour of least random rank, so the
    graph shrinks by a constant factor a pass, whatever its shape.
    """
    edges = materialize(links.filter("a <> b").distinct())
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))
        merged = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                             .select(F.col("a").alias("node"), F.least(F.col("near"), rank("a"))["node"].alias("to")))
        if roots is None:
            roots = merged.select("node", F.col("to").alias("root"))
        else:
            step = merged.withColumnRenamed("node", "root")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left = merged.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = materialize(edges.join(left, "a").join(right, "b").filter("x <> y")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return roots


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add to every row the columns of its group; ``groups`` is an aggregate by ``key``.

    A group may hold a large share of all rows.  Spark splits such a key in a join only if it
    shuffles both sides for it, so the aggregate is stored without its partitioning.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(materialize(groups.coalesce(parts)), key)
