"""Join operators: catalog merge, reconciliation, ID remapping and lookups.

Dimension tables of fixed size (sources, aliases) are broadcast only after a
bounded row count confirms they are small; everything else is left to the
planner, where adaptive execution turns a sort-merge join into a broadcast
join at run time when the materialized side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for an explicit broadcast of a dimension table.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table is unexpectedly large; then the planner's own join choice
    applies.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def remap_ids(df: DataFrame, aliases: DataFrame, id_col: str = "lot_id",
              scope: str = "source_id") -> DataFrame:
    """Replace renamed IDs by their current ID, one hop, passing misses through.

    ``aliases`` has ``scope, old_id, new_id``; when several rows share an
    old ID the least new ID wins.  Adds ``renamed``.
    """
    one = (aliases.groupBy(scope, "old_id").agg(F.min("new_id").alias("__new_id"))
           .withColumnRenamed("old_id", "__old_id"))
    joined = df.join(small_side(one),
                     (df[scope] == one[scope]) & (df[id_col] == one["__old_id"]), "left")
    return (joined.drop(one[scope])
            .withColumns({"renamed": F.col("__new_id").isNotNull(),
                          id_col: F.coalesce(F.col("__new_id"), F.col(id_col))})
            .drop("__new_id", "__old_id"))


def reconcile_catalog(lots: DataFrame, seen: DataFrame, keys=("source_id", "lot_id"),
                      include_unknown: bool = False, include_all: bool = False) -> DataFrame:
    """Match the catalog against the IDs seen in readings.

    Neither flag keeps observed catalog lots only; ``include_unknown`` adds a
    stub (name = ID, type unknown) for each seen ID missing from the catalog;
    ``include_all`` keeps lots never observed.  ``seen`` must hold distinct keys.
    """
    keys = list(keys)
    base = lots if include_all else lots.join(seen, keys, "left_semi")
    if not include_unknown:
        return base
    stubs = (seen.join(lots.select(*keys), keys, "left_anti")
             .withColumns({"name": F.col(keys[-1]), "type": F.lit("unknown")}))
    return base.unionByName(stubs, allowMissingColumns=True)


def lookup_required(df: DataFrame, dim: DataFrame, left_keys, right_keys) -> DataFrame:
    """Flag rows of ``df`` that have a match in ``dim`` (``matched``); a null
    key never matches.  ``dim`` must be unique on ``right_keys``."""
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = df[lk] == dim[rk]
        cond = c if cond is None else cond & c
    marked = dim.withColumn("__hit", F.lit(True))
    out = df.join(marked, cond, "left")
    return out.withColumn("matched", F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def choose_catalog(stored: DataFrame, extracted: DataFrame, key: str = "source_id") -> DataFrame:
    """Per source, the stored catalog when it has rows, else the extracted one."""
    covered = stored.select(key).distinct()
    return stored.unionByName(extracted.join(covered, key, "left_anti"), allowMissingColumns=True)


def overlay_attributes(layers, keys, fields, defaults: dict | None = None) -> DataFrame:
    """Layer attribute tables, later layers winning, over ``defaults``.

    A layer supplies a field when it has a row for the key and a column for
    the field; a supplied field wins even when its value is null (no
    ``coalesce``).  Where the last layer has a ``supplied`` column, it names the
    fields that the row itself supplies.  Rows come from the last layer (the listing).  Each layer
    must be unique on ``keys``.
    """
    keys = list(keys)
    defaults = defaults or {}
    *lower, top = layers
    partly = "supplied" in top.columns
    out = top.select(*keys, *([F.col("supplied").alias("__supplied")] if partly else []), *[F.col(f).alias(f"__top_{f}") for f in fields if f in top.columns])
    order = []
    for i, layer in enumerate(reversed(lower)):
        supplied = [f for f in fields if f in layer.columns]
        tagged = layer.select(*keys, F.lit(True).alias(f"__p{i}"),
                              *[F.col(f).alias(f"__l{i}_{f}") for f in supplied])
        out = out.join(tagged, keys, "left")
        order.append((i, supplied))
    cols = []
    for f in fields:
        if f in top.columns and not partly:
            cols.append(F.col(f"__top_{f}").alias(f))
            continue
        expr = None
        for i, supplied in order:
            if f in supplied:
                cond, val = F.col(f"__p{i}").isNotNull(), F.col(f"__l{i}_{f}")
                expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        default = F.lit(defaults.get(f))
        value = default if expr is None else expr.otherwise(default)
        if f in top.columns:
            value = F.when(F.array_contains("__supplied", f), F.col(f"__top_{f}")).otherwise(value)
        cols.append(value.alias(f))
    return out.select(*keys, *cols)


def merge_layers(entries: DataFrame, keys, fields, order, defaults: dict | None = None) -> DataFrame:
    """One row per key whose fields come from the uppermost entry that supplies each.

    ``supplied`` names the fields an entry supplies; a supplied field wins even when it is null.
    Entries rank by the columns ``order``, the greatest winning; a field that no entry supplies
    has its default.  Any number of layers takes one aggregate that combines before the shuffle.
    """
    rank = F.struct(*order)
    winner = lambda f: F.max_by(F.struct(F.col(f)), F.when(F.array_contains("supplied", f), F.struct(rank, F.col(f)))).alias(f)
    merged = entries.groupBy(*keys).agg(*[winner(f) for f in fields])
    default = lambda f: F.lit((defaults or {}).get(f))
    return merged.select(*keys, *[F.when(F.col(f).isNull(), default(f)).otherwise(F.col(f)[f]).alias(f) for f in fields])
