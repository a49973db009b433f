"""The rebuilt catalog: layers by field, and every lot of every kind of document."""
import datetime as dt

from test_guidance import tables

from feedforge.plans import pages, rebuild, registers

PAYLOAD = "payload_id string, source_id string, crawl_id string, fetched_at timestamp, url string, format string, content binary"
LOT = ("source_id string, lot_id string, name string, type string, public_url string, source_url string, address string, capacity int,"
       " has_live_capacity boolean, latitude double, longitude double")


def test_hand_made_lots(spark, tmp_path):
    def land(name, *rows):
        frame = spark.createDataFrame([(f"{name}{i}", "s", "c", dt.datetime(2024, 1, day), "https://s.example.com/list", kind, body.encode())
                                       for i, (day, kind, body) in enumerate(rows)], PAYLOAD)
        frame.write.parquet(f"{tmp_path}/{name}.parquet")

    feature = ('{"features": [{"properties": {"id": "%s", "name": "%s", "total": %s, "address": %s}, "geometry": {"type": "Point", "coordinates": [%s]}}]}')
    land("fetches", (2, "geojson", feature % ("smarkt", "Markt", 20, '"New Street"', "9.0, 48.0")),
         (1, "geojson", feature % ("smarkt", "Old Markt", 10, '"Old Street"', "1.0, 2.0")), (3, "geojson", feature % ("stg1", "TG 1", "null", "null", "0, 0")))
    page = "<h1>Markt</h1><div>Anzahl</div><div>k.A.</div><h3>Adresse</h3><div>Own Street 1</div>"
    land("detail_pages", (1, "html", page))
    land("feed_documents", (1, "xml", '<r><parkingRecord id="sreg"><parkingName>P 9</parkingName><parkingNumberOfSpaces>9</parkingNumberOfSpaces></parkingRecord></r>'))
    stored = [("s", "smarkt", "Stored", "garage", "https://m.example.com", None, "Stored Street", 5, True, 50.0, 8.0),
              ("s", "stg1", "Stored", None, "", None, "Stored Street", 5, True, 50.0, 8.0),
              ("s", "sonly", " ", "Parkhaus", None, None, "", None, False, 95.0, 8.0), ("unknown", "x", "x", None, None, None, None, 1, True, 1.0, 1.0)]
    spark.createDataFrame(stored, LOT).write.parquet(f"{tmp_path}/lot_catalog.parquet")
    spark.createDataFrame([("s", "https://s.example.com")], "source_id string, public_url string").write.parquet(f"{tmp_path}/feeds.parquet")
    assert {tuple(r) for r in rebuild.rebuild_lot_catalog(spark, str(tmp_path)).collect()} == {
        # The page's own capacity is unknown, which counts; it has no position.
        ("s", "smarkt", "Markt", "garage", "https://m.example.com", "Own Street 1", None, True, 48.0, 9.0),
        ("s", "stg1", "TG 1", "underground", "https://s.example.com", None, None, True, None, None),
        ("s", "sonly", "sonly", "garage", "https://s.example.com", None, None, False, None, None),
        ("s", "sreg", "P 9", "unknown", "https://s.example.com", None, 9, False, None, None)}


def test_every_lot_is_in_the_catalog_once(spark):
    folder = tables("odd")
    rows = rebuild.rebuild_lot_catalog(spark, folder).collect()
    found = {(r.source_id, r.lot_id): r for r in rows}
    assert len(found) == len(rows)
    stored = {(r.source_id, r.lot_id) for r in spark.read.parquet(f"{folder}/lot_catalog.parquet").collect()}
    sites = {(r.source_id, r.uid) for r in registers.import_datex_sites(spark, folder).collect()}
    sites |= {(r.source_id, r.uid) for r in registers.import_station_inventories(spark, folder).collect()}
    sources = {r.source_id for r in spark.read.parquet(f"{folder}/feeds.parquet").collect()}
    assert {k for k in stored | sites if k[0] in sources} <= found.keys()
    newest = {}
    for r in pages.lot_details(spark, folder).orderBy("fetched_at", "payload_id").collect():
        newest[r.source_id, r.name] = r.address
    addresses = {(source, lot.address) for (source, _), lot in found.items()}
    assert newest and {(source, address) for (source, _), address in newest.items() if address} <= addresses
