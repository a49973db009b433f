"""Merging each fetch's readings with the lot catalog and source details.

Readings cross the network once.  Each source's fetches are dealt over a few places,
and every place gets a copy of that source's catalog lots, so deduplication, the catalog
merge, failure isolation and whatever is later grouped by ``place`` and fetch all reuse
that partitioning.  Catalog texts are never sent along with single readings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.text import nullif_empty
from feedforge.functions.times import whole_seconds
from feedforge.operators.cleaning import complete_counts, counts_conflict, normalize_status
from feedforge.operators.joins import small_side
from feedforge.storage import materialize

CATALOG_FIELDS = ("name", "type", "address", "latitude", "longitude", "has_live_capacity")


READING_COLUMNS = ("payload_id", "source_id", "fetched_at", "pos", "lot_id", "status",
                   "num_free", "num_occupied", "capacity")


# Readings for each catalog lot that is copied to a further place, so copies stay a fraction of the readings.
READINGS_PER_COPY = 4


class Snapshot(NamedTuple):
    lots: DataFrame       # one row per kept reading, with catalog fields and lot_index
    failures: DataFrame   # payload_id, source_id, reason, cut_pos
    rows: DataFrame       # all distinct readings with those columns, ``kept`` and the failure's reason


def place_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings and copies of the catalog, partitioned by ``place``.

    A place holds whole fetches of one source and all catalog lots of that source, whose
    rows have ``__lot`` instead of a reading's columns.  A fetch with readings of several
    sources lies with the least of them, where it finds the lots of the others, too.
    """
    count = max(1, readings.count() // (READINGS_PER_COPY * max(1, catalog.count())))
    place = lambda home, part: F.xxhash64(home, F.pmod(part, F.lit(count)).cast("long")).alias("place")
    fetches = readings.select("payload_id", "source_id").distinct().withColumn(
        "__home", F.min("source_id").over(Window.partitionBy("payload_id")))
    moved = small_side(fetches.filter(~F.col("source_id").eqNullSafe(F.col("__home")))
                       .select(F.col("payload_id").alias("__moved"), "__home").distinct())
    homes = small_side(fetches.filter("source_id IS NOT NULL").select("source_id", "__home").distinct())
    placed = readings.join(moved, F.col("payload_id").eqNullSafe(F.col("__moved")), "left").select(
        *readings.columns, place(F.coalesce("__home", "source_id"), F.xxhash64("payload_id")))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    copies = catalog.join(homes, "source_id").withColumn("__part", parts).select(
        "source_id", "lot_id", "__lot", place(F.col("__home"), F.col("__part")))
    return placed.unionByName(copies, allowMissingColumns=True).repartition("place")


def isolate_failures(readings: DataFrame, bad_sources: DataFrame, mode: str = "prefix") -> DataFrame:
    """Confine fatal errors to their fetch.

    A fetch whose source is in ``bad_sources`` keeps no rows.  A fetch that
    reports one ID twice keeps, in ``prefix`` mode, the rows before the first
    repeat; in ``payload`` mode it keeps none.  Adds ``kept``, ``reason`` and
    ``cut_pos``, the place of the first repeat.
    """
    w = Window.partitionBy("place", "payload_id", "lot_id").orderBy("pos")
    ranked = readings.withColumn("__rank", F.row_number().over(w))
    repeat = F.min(F.when(F.col("__rank") == 2, F.col("pos"))).over(Window.partitionBy("place", "payload_id"))
    marked = ranked.withColumn("cut_pos", repeat).drop("__rank")
    marked = marked.join(small_side(bad_sources.withColumn("__bad_source", F.lit(True))),
                         "source_id", "left")
    reason = (F.when(F.col("__bad_source"), F.lit("catalog_duplicate_id"))
              .when(F.col("cut_pos").isNotNull(), F.lit("reading_duplicate_id")))
    kept = F.col("__bad_source").isNull() & F.col("cut_pos").isNull()
    if mode != "payload":
        kept = F.col("__bad_source").isNull() & (F.col("cut_pos").isNull() | F.coalesce(F.col("pos") < F.col("cut_pos"), F.lit(False)))
    return marked.withColumns({"reason": reason, "kept": kept}).drop("__bad_source")


def build_snapshot(readings: DataFrame, lots: DataFrame, sources: DataFrame,
                   mode: str = "prefix", shared: bool = False) -> Snapshot:
    """Snapshot lots for every fetch.

    ``readings``: at least payload_id, source_id, fetched_at, pos, lot_id,
    status, num_free, num_occupied, capacity; rows equal in all their
    columns are identical repeats.  ``lots``: the catalog keyed by
    (source_id, lot_id).  ``sources``: one row per source.

    Identical repeated readings count once; statuses are normalized; counts
    are completed from the live capacity before the merge, so a catalog
    capacity never fills in a count.  A non-null live capacity wins over the
    catalog's.  ``source_url`` is the first non-empty of the lot's, the
    source's and the source's public URL.  With ``shared`` the rows are
    computed once and materialized, for jobs that read them in several branches.
    """
    dup_catalog = (lots.groupBy("source_id", "lot_id").count().filter("count > 1")
                   .select("source_id").distinct())
    catalog = (lots.filter("source_id IS NOT NULL AND lot_id IS NOT NULL").join(dup_catalog, "source_id", "left_anti")
               .select("source_id", "lot_id", F.struct(*CATALOG_FIELDS, "capacity", "source_url").alias("__lot")))

    both = place_readings(readings, catalog).dropDuplicates().select("place", "__lot", *READING_COLUMNS)
    # A lot's catalog row comes before its readings.
    lot = Window.partitionBy("place", "source_id", "lot_id").orderBy(F.col("__lot").isNull())
    merged = (both.withColumn("lot", F.first("__lot", ignorenulls=True).over(lot.rowsBetween(Window.unboundedPreceding, 0)))
              .filter("__lot IS NULL").drop("__lot"))
    marked = isolate_failures(merged, dup_catalog, mode)

    # The lot's place in its snapshot.
    order = Window.partitionBy("place", "payload_id", "kept").orderBy("pos")
    marked = marked.withColumn("lot_index", (F.row_number().over(order) - 1).cast("int"))
    marked = complete_counts(marked.withColumn("status", normalize_status(F.col("status"))))
    src = small_side(sources.select(
        "source_id", F.col("source_url").alias("__src_url"),
        F.col("public_url").alias("__src_public_url")))
    rows = marked.join(src, "source_id", "left").select(
        "place", "payload_id", "pos", "source_id",
        F.col("lot_id").alias("id"),
        whole_seconds(F.col("fetched_at")).alias("timestamp"),
        "status", "num_free", "num_occupied",
        F.coalesce(F.col("capacity"), F.col("lot.capacity")).alias("capacity"),
        *[F.col(f"lot.{name}").alias(name) for name in CATALOG_FIELDS],
        F.coalesce(nullif_empty(F.col("lot.source_url")), nullif_empty(F.col("__src_url")),
                   nullif_empty(F.col("__src_public_url"))).alias("source_url"),
        F.col("lot").isNotNull().alias("in_catalog"),
        counts_conflict(F.col("capacity"), F.col("num_free"), F.col("num_occupied")).alias("counts_conflict"),
        "lot_index", "kept", "reason", "cut_pos")
    if shared:
        rows = materialize(rows)
    failures = (rows.filter("reason IS NOT NULL").groupBy("place", "payload_id", "source_id", "reason")
                .agg(F.min("cut_pos").alias("cut_pos")).drop("place"))
    return Snapshot(rows.filter("kept").drop("place", "kept", "reason", "cut_pos"), failures, rows)
