"""Snapshot audits on hand-made snapshots (the values are made up)."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from feedforge.operators.audit import completeness_findings, structure_findings
from feedforge.operators.snapshot import build_snapshot

POOL = ("payload_id string, source_id string, name string, public_url string, source_url string, "
        "timezone string, attribution_license string, attribution_url string, attribution_contributor string")
LOTS = ("payload_id string, source_id string, lot_index int, id string, name string, type string, status string, "
        "source_url string, has_live_capacity boolean, address string, latitude double, longitude double, "
        "capacity int, num_free int, num_occupied int")
FAIL = "payload_id string, source_id string, reason string"

GOOD_POOL = ("p", "demo", "Demo", "https://demo.example.com", "https://demo.example.com/api", "Europe/Berlin",
             "CC-BY", "https://example.com/license", "Demo GmbH")
GOOD_LOT = ("p", "demo", 0, "demolot", "Lot", "garage", "open", "https://demo.example.com/lot", True,
            "Street 1", 50.0, 8.0, 100, 60, 40)


def findings(spark, pool_rows, lot_rows, fails=()):
    pool = spark.createDataFrame(pool_rows, POOL)
    lots = spark.createDataFrame(lot_rows, LOTS)
    failures = spark.createDataFrame(list(fails), FAIL)
    structural = structure_findings(pool, lots)
    complete = completeness_findings(pool, lots, failures).join(structural.select("payload_id"), "payload_id",
                                                                "left_anti")
    rows = structural.unionByName(complete).orderBy(F.col("lot_index").asc_nulls_first(), "priority", "path")
    return [(r.path, r.priority) for r in rows.collect()]


def test_complete_snapshot_has_no_findings(spark):
    assert findings(spark, [GOOD_POOL], [GOOD_LOT]) == []


def test_long_pool_id_is_structural(spark):
    pool = ("p", "x" * 65) + GOOD_POOL[2:]
    lot = ("p", "x" * 65) + GOOD_LOT[2:]
    assert findings(spark, [pool], [lot]) == [("pool.id", 0)]


def test_source_url_without_scheme(spark):
    pool = GOOD_POOL[:4] + ("demo.example.com/api",) + GOOD_POOL[5:]
    assert findings(spark, [pool], [GOOD_LOT]) == [("pool.source_url", 0)]


def test_sparse_snapshot(spark):
    pool = GOOD_POOL[:6] + (None, None, None)
    lot = ("p", "demo", 0, "demolot", "Lot", "unknown", "unknown", "https://demo.example.com/lot", False,
           None, None, None, None, None, None)
    assert findings(spark, [pool], [lot]) == [
        ("pool.attribution_contributor", 3), ("pool.attribution_license", 3), ("pool.attribution_url", 3),
        ("lots.0.address", 1), ("lots.0.capacity", 1), ("lots.0.latitude", 1), ("lots.0.type", 2),
        ("lots.0.num_free", 4)]


def test_free_and_capacity_missing(spark):
    lot = GOOD_LOT[:12] + (None, None, 40)
    assert findings(spark, [GOOD_POOL], [lot]) == [("lots.0.capacity", 1), ("lots.0.capacity", 2)]


def test_failed_fetch_is_reported(spark):
    assert findings(spark, [GOOD_POOL], [GOOD_LOT], [("p", "demo", "reading_duplicate_id")]) == [("errors", 0)]


def test_readings_meet_their_lots_where_their_fetch_lies(spark):
    readings = spark.createDataFrame(
        [(p, s, datetime(2024, 3, 4), i, lot, "open", 1, None, None)
         for p, fetch in enumerate([[("a", "x"), ("a", "y")], [("b", "x"), ("a", "y"), (None, "x")], [("b", "x"), ("b", "z"), ("b", "x")]] * 9)
         for i, (s, lot) in enumerate(fetch)],
        "payload_id long, source_id string, fetched_at timestamp, pos int, lot_id string, status string, num_free int,"
        " num_occupied int, capacity int")
    lots = spark.createDataFrame(
        [(s, lot, f"{s} {lot}", None, None, 1.0, 2.0, True, 5, None) for s, lot in (("a", "x"), ("a", "y"), ("b", "x"))],
        "source_id string, lot_id string, name string, type string, address string, latitude double, longitude double,"
        " has_live_capacity boolean, capacity int, source_url string")
    sources = spark.createDataFrame([("a", "u", "v")], "source_id string, source_url string, public_url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = build_snapshot(readings.union(readings), lots, sources)
        plan = found.lots._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.payload_id, r.lot_index, r.name) for r in found.lots.collect())
        failed = sorted((r.payload_id, r.reason, r.cut_pos) for r in found.failures.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Readings are not sent to a large catalog and back.
    assert not re.search("SortMergeJoin.*LeftOuter", plan)
    names = [["a x", "a y"], ["b x", "a y"], ["b x", None]] * 9
    assert rows == [(p, i, name) for p, fetch in enumerate(names) for i, name in enumerate(fetch)]
    assert failed == sorted((p, "reading_duplicate_id", 2) for p in range(27) for _ in range((0, 3, 1)[p % 3]))
