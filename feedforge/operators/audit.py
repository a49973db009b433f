"""Snapshot audits.

``structure_findings`` reports the first structural violation of each
snapshot (priority 0); ``completeness_findings`` reports missing data at
priorities 0-4 for snapshots without a structural violation.  Both work on
the flat snapshot tables: one row per source (pool) and one per lot, with
``lot_index`` the lot's place in its snapshot.  Every check is a column
expression; the per-snapshot pick is a ``min_by`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import vocab

URL = r"^[a-z]+://.+"
POOL_ID = r"^[a-z0-9\-]+$"
LOT_ID = r"^[a-z0-9\-æøé]+$"
# Lot type and status patterns are unanchored alternations of the vocabularies.
LOT_TYPE_PATTERN = "|".join(vocab.LOT_TYPES)
STATUS_PATTERN = "|".join(vocab.READING_STATUSES)

FINDING_TYPE = "array<struct<path:string,code:string,rule:int>>"


def _rule(cond: Column, path: Column, code: str, rule: int) -> Column:
    return F.when(cond, F.struct(path.alias("path"), F.lit(code).alias("code"), F.lit(rule).alias("rule")))


def _too_long(col: Column, n: int) -> Column:
    return F.length(col) > n


def pool_violations(pool: DataFrame) -> DataFrame:
    """Structural violations of each source record, in schema order."""
    def p(field: str) -> Column:
        return F.lit(f"pool.{field}")

    checks = [
        _rule(F.col("source_id").isNull(), p("id"), "required", 1),
        _rule(~F.col("source_id").rlike(POOL_ID) | _too_long(F.col("source_id"), 64), p("id"), "pattern", 2),
        _rule(F.col("name").isNull(), p("name"), "required", 3),
        _rule(_too_long(F.col("name"), 64), p("name"), "too_long", 4),
        _rule(F.col("public_url").isNull(), p("public_url"), "required", 5),
        _rule(~F.col("public_url").rlike(URL) | _too_long(F.col("public_url"), 4096), p("public_url"), "pattern", 6),
        _rule(~F.col("source_url").rlike(URL) | _too_long(F.col("source_url"), 4096), p("source_url"), "pattern", 7),
        _rule(_too_long(F.col("timezone"), 64), p("timezone"), "too_long", 8),
        _rule(~F.col("attribution_url").rlike(r"[a-z]+://.+"), p("attribution_url"), "pattern", 9),
        _rule(_too_long(F.col("attribution_contributor"), 128), p("attribution_contributor"), "too_long", 10),
    ]
    return pool.withColumn("__v", F.array_compact(F.array(*checks)).cast(FINDING_TYPE))


def lot_violations(lots: DataFrame) -> DataFrame:
    """Structural violations of each snapshot lot, in schema order."""
    def p(field):
        return F.concat(F.lit("lots."), F.col("lot_index").cast("string"), F.lit("." + field))
    checks = [
        _rule(F.col("id").isNull() | ~F.col("id").rlike(LOT_ID) | _too_long(F.col("id"), 64), p("id"), "pattern", 21),
        _rule(F.col("name").isNull(), p("name"), "required", 22),
        _rule(_too_long(F.col("name"), 64), p("name"), "too_long", 23),
        _rule(F.col("type").isNull(), p("type"), "required", 24),
        _rule(~F.col("type").rlike(LOT_TYPE_PATTERN) | _too_long(F.col("type"), 32), p("type"), "pattern", 25),
        _rule(~F.coalesce(F.col("status").rlike(STATUS_PATTERN), F.lit(False)), p("status"), "pattern", 26),
        _rule(F.col("source_url").isNull(), p("source_url"), "required", 27),
        _rule(~F.col("source_url").rlike(URL), p("source_url"), "pattern", 28),
        _rule(F.col("has_live_capacity").isNull(), p("has_live_capacity"), "required", 29),
        _rule(_too_long(F.col("address"), 1024), p("address"), "too_long", 30),
    ]
    return lots.withColumn("__v", F.array_compact(F.array(*checks)).cast(FINDING_TYPE))


def structure_findings(pool: DataFrame, lots: DataFrame) -> DataFrame:
    """The first structural violation of each snapshot (priority 0).

    ``pool``: payload_id plus the source's fields; ``lots``: payload_id,
    lot_index and the snapshot lot fields.
    """
    pv = (pool_violations(pool).select("payload_id", "source_id", F.inline("__v"))
          .withColumn("lot_index", F.lit(None).cast("int")))
    lv = lot_violations(lots).select("payload_id", "source_id", "lot_index", F.inline("__v"))
    allv = pv.unionByName(lv)
    order = F.struct(F.coalesce(F.col("lot_index"), F.lit(-1)), F.col("rule"))
    first = allv.groupBy("payload_id", "source_id").agg(
        F.min_by(F.struct("path", "code", "lot_index"), order).alias("__f"))
    return first.select("payload_id", "source_id", "__f.path", "__f.lot_index",
                        F.lit(0).alias("priority"), "__f.code")


def _attr_missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def attribution_findings(pool: DataFrame) -> DataFrame:
    """Missing attribution per source: null or empty license, contributor or
    URL, one finding each, priority 3."""
    fields = ("attribution_license", "attribution_contributor", "attribution_url")
    arr = F.array_compact(F.array(*[F.when(_attr_missing(f), F.lit(f"pool.{f}")) for f in fields]))
    return pool.select("source_id", F.explode(arr).alias("path")).withColumn("priority", F.lit(3))


def completeness_findings(pool: DataFrame, lots: DataFrame, failures: DataFrame) -> DataFrame:
    """Missing data per snapshot: the fetch error (0), attribution (3), an
    unknown type (2), missing position, address or capacity (1), no counts
    while not nodata/error (4) and occupied without free or capacity (2)."""
    errs = failures.select("payload_id", "source_id", F.lit("errors").alias("path"),
                           F.lit(None).cast("int").alias("lot_index"), F.lit(0).alias("priority"),
                           F.col("reason").alias("code"))
    fields = ("attribution_license", "attribution_contributor", "attribution_url")
    missing = F.array_compact(F.array(*[F.when(_attr_missing(c), F.lit(f"pool.{c}")) for c in fields]))
    attr = pool.select("payload_id", "source_id", F.explode(missing).alias("path")).select(
        "payload_id", "source_id", "path", F.lit(None).cast("int").alias("lot_index"), F.lit(3).alias("priority"),
        F.lit("missing").alias("code"))

    def p(field):
        return F.concat(F.lit("lots."), F.col("lot_index").cast("string"), F.lit("." + field))

    def f(cond, field, prio, code, rule):
        return F.when(cond, F.struct(p(field).alias("path"), F.lit(prio).alias("priority"),
                                     F.lit(code).alias("code"), F.lit(rule).alias("rule")))
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = [
        f(F.col("type") == "unknown", "type", 2, "unknown_type", 1),
        f(lat.isNull(), "latitude", 1, "missing", 2),
        f(lat.isNotNull() & lon.isNull(), "longitude", 1, "missing", 3),
        f(F.col("address").isNull(), "address", 1, "missing", 4),
        f(F.col("capacity").isNull(), "capacity", 1, "missing", 5),
        f(F.col("num_free").isNull() & F.col("num_occupied").isNull() & ~F.col("status").isin("nodata", "error"),
          "num_free", 4, "no_counts", 6),
        f(F.col("num_occupied").isNotNull() & F.col("num_free").isNull() & F.col("capacity").isNull(),
          "capacity", 2, "occupied_only", 7),
    ]
    lot_f = (lots.select("payload_id", "source_id", "lot_index", F.inline(F.array_compact(F.array(*checks))))
             .select("payload_id", "source_id", "path", "lot_index", "priority", "code"))
    return errs.unionByName(attr).unionByName(lot_f)


def report_order(findings: DataFrame) -> DataFrame:
    """Findings ordered by source, source-level first, lot index, priority, path."""
    return findings.orderBy(F.col("source_id"), F.col("lot_index").asc_nulls_first(),
                            F.col("priority"), F.col("path"), F.col("payload_id"))
