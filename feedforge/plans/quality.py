"""Snapshot audits, the findings report and snapshot documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.times import DEFAULT_ZONE, utc_iso
from feedforge.operators.audit import (attribution_findings, completeness_findings, report_order,
                                       structure_findings)
from feedforge.operators.export import KEEP_NULLS, write_partitioned_text
from feedforge.operators.joins import small_side
from feedforge.plans.snapshots import snapshot_run
from feedforge.sources.tables import read_table

POOL_FIELDS = ("source_id", "name", "public_url", "source_url", "timezone", "attribution_license",
               "attribution_url", "attribution_contributor")


def _pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources' fields that a snapshot states."""
    return small_side(read_table(spark, tables_dir, "feeds", list(POOL_FIELDS)).withColumn(
        "timezone", F.coalesce(F.trim(F.col("timezone")), F.lit(DEFAULT_ZONE))))


def audit_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of every fetch's snapshot: the first structural violation
    (priority 0), else the completeness findings, with path and priority."""
    # Structural and completeness audits both read the lots: build them once.
    snap = snapshot_run(spark, tables_dir, shared=True)
    fetches = read_table(spark, tables_dir, "occupancy", ["payload_id", "source_id"]).distinct()
    pool = fetches.join(_pool(spark, tables_dir), "source_id", "left")
    structural = structure_findings(pool, snap.lots)
    # A snapshot with a structural violation gets no completeness findings.
    complete = completeness_findings(pool, snap.lots, snap.failures).join(
        structural.select("payload_id"), "payload_id", "left_anti")
    return structural.unionByName(complete)


def audit_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing attribution per source, at the completeness audit's priority."""
    feeds = read_table(spark, tables_dir, "feeds", ["source_id", "attribution_license",
                                                    "attribution_contributor", "attribution_url"])
    return attribution_findings(feeds).select("source_id", "path", F.col("priority").cast("int"))


AUDIT_COMPLETENESS_SQL = """
SELECT source_id, 'pool.' || f AS path, 3 AS priority FROM (
  SELECT source_id, 'attribution_license' AS f, attribution_license AS v FROM feeds
  UNION ALL SELECT source_id, 'attribution_contributor', attribution_contributor FROM feeds
  UNION ALL SELECT source_id, 'attribution_url', attribution_url FROM feeds)
WHERE v IS NULL OR v = ''
"""


def findings_report(spark: SparkSession, tables_dir: str, max_priority: int = 4) -> DataFrame:
    """Audit findings up to ``max_priority``, ordered by source, source-level
    first, lot index, priority and path."""
    findings = audit_snapshots(spark, tables_dir).filter(F.col("priority") <= max_priority)
    return report_order(findings)


def snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per fetch: the source, its lots in feed order with
    nulls kept and times without a zone suffix, and the error of a failed
    fetch (a failed fetch still gets a document)."""
    rows = snapshot_run(spark, tables_dir).rows
    lot_struct = F.struct(
        F.col("lot_index").alias("__i"), "id", "name", "type", "status", "num_free", "num_occupied", "capacity",
        "address", "latitude", "longitude", "has_live_capacity", "source_url",
        utc_iso(F.col("timestamp"), suffix="", micros=False).alias("timestamp"))
    # Readings already lie together by place and fetch, so all parts of a document come from one pass.
    fetches = rows.groupBy("place", "payload_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kept"), lot_struct))).alias("__lots"),
        F.collect_set(F.struct("source_id")).alias("__sources"),
        F.collect_set(F.when(F.col("reason").isNotNull(), F.struct("source_id", "reason"))).alias("__failures"))
    docs = (fetches.select("payload_id", "__lots", "__failures", F.explode("__sources").alias("__source"))
            .select("payload_id", "__lots", "__source.source_id", F.explode_outer("__failures").alias("__failure"))
            .withColumn("error", F.col("__failure.reason")).join(_pool(spark, tables_dir), "source_id", "left"))
    lots_json = F.transform("__lots", lambda s: s.dropFields("__i"))
    pool_json = F.struct(F.col("source_id").alias("id"), *[F.col(c) for c in POOL_FIELDS if c != "source_id"])
    doc = F.to_json(F.struct(pool_json.alias("pool"), lots_json.alias("lots"), F.col("error")), KEEP_NULLS)
    return docs.select("payload_id", "source_id", doc.alias("doc"))


def export_snapshot_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot documents, written as JSON lines per source when ``out_dir`` is given."""
    docs = snapshot_documents(spark, tables_dir)
    if out_dir:
        write_partitioned_text(docs, out_dir, "source_id")
    return docs
