"""Scrape, audit and export of per-fetch snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators.snapshot import Snapshot, build_snapshot
from feedforge.sources.tables import read_table

READING_COLUMNS = ("payload_id", "source_id", "fetched_at", "pos", "lot_id", "status",
                   "num_free", "num_occupied", "capacity")

SNAPSHOT_COLUMNS = ("payload_id", "pos", "source_id", "id", "timestamp", "status", "num_free",
                    "num_occupied", "capacity", "name", "type", "address", "latitude",
                    "longitude", "has_live_capacity", "source_url", "in_catalog")


def snapshot_run(spark: SparkSession, tables_dir: str, shared: bool = False) -> Snapshot:
    """The snapshot of every fetch; ``shared`` materializes the deduplicated
    readings once, for jobs that read both the lots and the failures."""
    # Identical repeats are judged on every column, so read them all.
    readings = read_table(spark, tables_dir, "occupancy")
    lots = read_table(spark, tables_dir, "lot_catalog")
    sources = read_table(spark, tables_dir, "feeds")
    return build_snapshot(readings, lots, sources, shared=shared)


def write_snapshot(snap: Snapshot, out_dir: str) -> None:
    """Write snapshot lots partitioned by source, and the failed fetches."""
    snap.lots.write.mode("errorifexists").partitionBy("source_id").parquet(f"{out_dir}/snapshot_lots")
    snap.failures.write.mode("errorifexists").parquet(f"{out_dir}/failed_fetches")


def scrape_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fetch's readings merged with the stored catalog and source
    details, one row per kept reading (the scrape command for all sources).
    With ``out_dir`` the lots and the failed fetches are also written."""
    snap = snapshot_run(spark, tables_dir)
    if out_dir:
        write_snapshot(snap, out_dir)
    return snap.lots.select(*SNAPSHOT_COLUMNS)


# Reference SQL (DuckDB) for scrape_snapshots.
SCRAPE_SNAPSHOTS_SQL = """
WITH occ AS (SELECT DISTINCT * FROM occupancy),
dup_cat AS (SELECT DISTINCT source_id FROM lot_catalog GROUP BY source_id, lot_id HAVING count(*) > 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY payload_id, lot_id ORDER BY pos) AS rk FROM occ),
cut AS (SELECT payload_id, min(pos) AS cut_pos FROM ranked WHERE rk = 2 GROUP BY payload_id),
kept AS (
  SELECT o.* FROM occ o LEFT JOIN cut c USING (payload_id)
  WHERE o.source_id NOT IN (SELECT source_id FROM dup_cat)
    AND (c.cut_pos IS NULL OR o.pos < c.cut_pos)),
norm AS (
  SELECT payload_id, pos, source_id, lot_id, fetched_at, capacity,
         CASE WHEN lower(trim(status)) IN ('open','closed','unknown','nodata','error')
              THEN lower(trim(status)) ELSE 'unknown' END AS status,
         CASE WHEN num_free IS NULL AND capacity IS NOT NULL THEN capacity - num_occupied ELSE num_free END AS num_free,
         CASE WHEN num_occupied IS NULL AND capacity IS NOT NULL THEN capacity - num_free ELSE num_occupied END AS num_occupied
  FROM kept)
SELECT n.payload_id, n.pos, n.source_id, n.lot_id AS id,
       date_trunc('second', n.fetched_at) AS "timestamp",
       n.status, n.num_free, n.num_occupied,
       coalesce(n.capacity, l.capacity) AS capacity,
       l.name, l.type, l.address, l.latitude, l.longitude, l.has_live_capacity,
       coalesce(nullif(l.source_url, ''), nullif(f.source_url, ''), nullif(f.public_url, '')) AS source_url,
       l.lot_id IS NOT NULL AS in_catalog
FROM norm n
LEFT JOIN lot_catalog l ON l.source_id = n.source_id AND l.lot_id = n.lot_id
LEFT JOIN feeds f ON f.source_id = n.source_id
"""
