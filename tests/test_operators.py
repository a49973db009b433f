"""Generic operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from feedforge.operators.joins import overlay_attributes, reconcile_catalog, remap_ids
from feedforge.operators.ordered import dedupe_ordered, fold_cells, previous_in_order


def test_previous_in_order_crosses_buckets(spark):
    rows = [("a", 1, 0, 10), ("a", 2, 0, 12), ("a", 3, 1, None), ("a", 4, 3, 7), ("b", 1, 3, 5)]
    df = spark.createDataFrame(rows, "k string, t int, bucket int, v int")
    out = previous_in_order(df, ["k"], ["t"], "v", "bucket")
    got = sorted((r.k, r.t, r.prev) for r in out.collect())
    assert got == [("a", 1, None), ("a", 2, 10), ("a", 3, 12), ("a", 4, None), ("b", 1, None)]


def test_previous_in_order_keeps_null_keys_within_their_bucket(spark):
    rows = [(None, 1, 0, 10), (None, 2, 0, 12), (None, 3, 1, 7), ("a", 1, None, 4), ("a", 2, 0, 6)]
    df = spark.createDataFrame(rows, "k string, t int, bucket int, v int")
    got = {(r.k, r.t): r.prev for r in previous_in_order(df, ["k"], ["t"], "v", "bucket").collect()}
    assert got == {(None, 1): None, (None, 2): 10, (None, 3): None, ("a", 1): None, ("a", 2): 4}


def test_fold_cells_drops_incomplete_tail(spark):
    cells = spark.createDataFrame([("p", i, f"c{i}") for i in range(7)], "p string, pos int, v string")
    got = sorted((r.record, r.cells) for r in fold_cells(cells, ["p"], "pos", "v", 3).collect())
    assert got == [(0, ["c0", "c1", "c2"]), (1, ["c3", "c4", "c5"])]


def test_dedupe_first_and_last(spark):
    df = spark.createDataFrame([("p", "u", 3, "x"), ("p", "u", 2, "y"), ("p", None, 5, "z")],
                               "p string, uid string, row_num int, name string")
    first = {r.uid: r.row_num for r in dedupe_ordered(df, ["p", "uid"], "row_num").collect()}
    last = {r.uid: r.row_num for r in dedupe_ordered(df, ["p", "uid"], "row_num", "last").collect()}
    assert first == {None: 5, "u": 2} and last == {None: 5, "u": 3}


def test_overlay_supplied_null_wins(spark):
    catalog = spark.createDataFrame([("s", "a", "Old A", 10), ("s", "b", "Old B", 20)],
                                    "source_id string, lot_id string, name string, capacity int")
    listing = spark.createDataFrame([("s", "a", None), ("s", "c", "New C")],
                                    "source_id string, lot_id string, name string")
    out = overlay_attributes([catalog, listing], ["source_id", "lot_id"], ["name", "capacity", "type"],
                             defaults={"type": "unknown"})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("s", "a", None, 10, "unknown"), ("s", "c", "New C", None, "unknown")]


def test_reconcile_flags(spark):
    lots = spark.createDataFrame([("s", "a", "A"), ("s", "b", "B")], "source_id string, lot_id string, name string")
    seen = spark.createDataFrame([("s", "a"), ("s", "x")], "source_id string, lot_id string")

    def ids(**kw):
        return sorted((r.lot_id, r.name) for r in reconcile_catalog(lots, seen, **kw).collect())
    assert ids() == [("a", "A")]
    assert ids(include_unknown=True) == [("a", "A"), ("x", "x")]
    assert ids(include_all=True) == [("a", "A"), ("b", "B")]
    assert ids(include_unknown=True, include_all=True) == [("a", "A"), ("b", "B"), ("x", "x")]


def test_remap_one_hop_least_new_id(spark):
    df = spark.createDataFrame([("s", "old"), ("s", "mid"), ("s", "keep"), ("t", "old")], "source_id string, lot_id string")
    aliases = spark.createDataFrame([("s", "old", "mid"), ("s", "old", "zz"), ("s", "mid", "new")],
                                    "source_id string, old_id string, new_id string")
    got = sorted((r.source_id, r.lot_id, r.renamed) for r in remap_ids(df, aliases).collect())
    assert got == [("s", "keep", False), ("s", "mid", True), ("s", "new", True), ("t", "old", False)]


def test_geojson_collections_chunked_equals_plain_document(spark):
    """A source spread over many range partitions still yields one document
    with every feature in binary ID order, as a plain JSON build does."""
    import json

    from feedforge.operators.export import geojson_collections

    # Made-up lots: a large source, a one-lot source, null coordinates and
    # IDs whose binary order differs from case-insensitive order.
    rows = [("big", f"L{i:04d}", f"Lot {i}", None if i % 7 == 0 else 8.5 + i / 1000, 49.0, i)
            for i in range(300)]
    rows += [("big", "a-lower", "lower", 8.0, 49.0, 1), ("big", "Z", "upper", None, None, None),
             ("one", "x", "only", 7.0, 48.0, 3)]
    lots = spark.createDataFrame(rows, "source_id string, id string, name string, longitude double, "
                                       "latitude double, capacity int").withColumns({
        "type": F.lit("garage"), "public_url": F.lit(None).cast("string"),
        "source_url": F.lit(None).cast("string"), "address": F.lit(None).cast("string"),
        "has_live_capacity": F.lit(None).cast("boolean")})
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunks = (lots.repartitionByRange("source_id", "id")
                  .select(F.spark_partition_id().alias("p")).distinct().count())
        got = {r.source_id: (r.n_features, json.loads(r.doc)) for r in geojson_collections(lots).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert chunks > 5

    def feature(r):
        _, lot_id, name, lon, lat, cap = r
        geometry = {"type": "Point", "coordinates": [lon, lat]} if lon is not None and lat is not None else None
        props = {"id": lot_id, "name": name, "type": "garage", "public_url": None, "source_url": None,
                 "address": None, "capacity": cap, "has_live_capacity": None}
        return {"type": "Feature", "properties": props, "geometry": geometry}

    want = {}
    for src in ("big", "one"):
        mine = sorted((r for r in rows if r[0] == src), key=lambda r: r[1].encode())
        want[src] = (len(mine), {"type": "FeatureCollection", "features": [feature(r) for r in mine]})
    assert got == want


def test_spread_and_materialize_keep_every_row(spark, capsys):
    from feedforge.sources.tables import spread
    from feedforge.storage import materialize

    rows = [(f"p{i % 5}", i, None if i % 4 == 0 else f"v{i}") for i in range(200)] + [("p0", 0, None)]
    df = spark.createDataFrame(rows, "payload_id string, pos int, v string").coalesce(1)
    spread_df = spread(df, "payload_id")
    assert spread_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    kept = materialize(spread_df.filter(F.col("pos") >= 0))
    assert sorted(kept.collect()) == sorted(df.collect())
    # A materialized frame is read back from its checkpoint, not recomputed.
    kept.explain()
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "Filter" not in plan


def test_write_documents_one_file_per_name_and_never_into_used_folder(spark, tmp_path):
    from feedforge.operators.export import write_documents

    docs = spark.createDataFrame([("a", '{"n": 1}'), ("b/c", '{"n": 2}'), ("d", "")], "name string, doc string")
    out = tmp_path / "docs"
    write_documents(docs, str(out), "name")
    got = {p.name: p.read_text(encoding="utf-8") for p in out.iterdir()}
    assert got == {"a.json": '{"n": 1}', "b_c.json": '{"n": 2}', "d.json": ""}
    with pytest.raises(FileExistsError):
        write_documents(docs, str(out), "name")
    assert {p.name for p in out.iterdir()} == set(got)
