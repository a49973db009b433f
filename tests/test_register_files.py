"""Registers sent as files against a plain parser over whole tables, and hand-made hard cases."""
import csv
import io
import os

import pytest

from feedforge.plans import registers
from feedforge.sources.xlsx import read_sheet
from payload_fixtures import xlsx_bytes

SCHEMA = "payload_id string, source_id string, crawl_id string, fetched_at timestamp, url string, format string, content binary"
SHEET_HEADER = ["POINT_X", "AnlagenNr", "Art_der_Anlage", "AnlageNamen", "POINT_Y", "Anzahl_Stellplätze_gesamt", "Gebühren"]


def imported(spark, folder, *documents):
    """Sites and rejects of documents given as (format, content)."""
    rows = [(f"p{i}", "s", "c", None, "u", kind, content) for i, (kind, content) in enumerate(documents)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/feed_documents.parquet")
    sites = registers.import_register_files(spark, str(folder), f"{folder}/rejects").collect()
    rejects = spark.read.parquet(f"{folder}/rejects").collect()
    return {(r.payload_id, r.pos): tuple(r)[3:] for r in sites}, {(r.payload_id, r.pos): (r.uid, r.reason) for r in rejects}


def test_comma_separated_files(spark, tmp_path):
    # Made up for the test, with faults in most records and a last one that is cut off.
    text = ('GEOM,id,type,ort,Kapazität\r\n'
            'POINT (9.5 50.25),1,p+r,"  Bahnhof, ""Nord""",12\r\n'
            '\r\n'
            'POINT (9.5 50.25),1,parkhaus,Markt,-\r\n'
            'POINT (9.5 50.25),3,wiese,Markt,5\r\n'
            'POINT (9.5 50.25),,parkhaus,Markt,5\r\n'
            'POINT (9.5 50.25),5,parkhaus,,5\r\n'
            'POINT (9.5 50.25),6,parkhaus,Markt,-5\r\n'
            'POINT (9.5 50.25),7,parkhaus,Markt,viele\r\n'
            ',8,parkhaus,Markt,5\r\n'
            'POINT (0 0),9,parkhaus,Markt,5\r\n'
            'POINT (509000 5500000),10,parkhaus,Markt,5\r\n'
            'POINT (9.5 50.25),11,parkfläche,Markt,\r\n'
            'POINT (9.5 50.25),12,parkhaus,"Mar')
    sites, rejects = imported(spark, tmp_path, ("csv", text.encode()), ("csv", text.encode("latin-1")), ("csv", b"id,ort\n1,a"), ("csv", b""))
    assert sites == {("p0", 0): ("1", '  Bahnhof, "Nord"', "OTHER", 12, 50.25, 9.5), ("p0", 1): ("1", "Markt", "CAR_PARK", None, 50.25, 9.5),
                     ("p0", 10): ("11", "Markt", "OFF_STREET_PARKING_GROUND", None, 50.25, 9.5)}
    reasons = ["unmapped type", "missing ID", "missing name", "capacity is no whole number: -5", "capacity is no whole number: viele",
               *["no valid position"] * 3]
    want = {("p0", pos): (str(pos + 1) if pos != 3 else None, reason) for pos, reason in enumerate(reasons, 2)}
    missing = "missing header: "
    assert rejects == {**want, ("p0", 11): ("12", "record is cut off"), ("p1", None): (None, "not valid UTF-8"),
                       ("p2", None): (None, missing + "type, Kapazität, GEOM"), ("p3", None): (None, missing + "id, ort, type, Kapazität, GEOM")}


def test_workbooks(spark, tmp_path):
    # 50 degrees north on the zone's central meridian, 9 degrees east.
    place = lambda *values: [500000, *values[:3], 5538630.702, *values[3:]]
    book = xlsx_bytes([SHEET_HEADER, place(1, "Am Straßenrand", "Ring", 7), [], place(2, "Wiese", "Ring", None), place(None, "Parkhaus", "Ring", 7),
                       place(4, "Parkhaus", "Ring", 7.5), [0, 5, "Parkhaus", "Ring", 0, 7], [5e7, 6, "Parkhaus", "Ring", 5e6, 7],
                       place(7, "Parkplatz", "Ring", "-", "ja")])
    sites, rejects = imported(spark, tmp_path, ("xlsx", book), ("xlsx", book[:300]), ("xlsx", xlsx_bytes([SHEET_HEADER[1:], [1]])))
    north, east = pytest.approx(50, abs=1e-6), pytest.approx(9, abs=1e-6)
    assert sites == {("p0", 0): ("1", "Ring", "ON_STREET", 7, north, east), ("p0", 1): ("2", "Ring", None, None, north, east),
                     ("p0", 6): ("7", "Ring", "OFF_STREET_PARKING_GROUND", None, north, east)}
    assert rejects == {("p0", 2): (None, "missing ID"), ("p0", 3): ("4", "capacity is no whole number: 7.5"), ("p0", 4): ("5", "no valid position"),
                       ("p0", 5): ("6", "no valid position"), ("p1", None): (None, "unreadable workbook: BadZipFile"),
                       ("p2", None): (None, "missing header: POINT_X")}


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_whole_tables_equal_a_plain_parser(spark, table_set):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    want = {}
    for d in spark.read.parquet(f"{tables}/feed_documents.parquet").filter("format IN ('csv', 'xlsx')").collect():
        try:
            rows = list(csv.reader(io.StringIO(d.content.decode()))) if d.format == "csv" else [cells for _, cells in read_sheet(bytes(d.content))]
        except Exception:
            continue
        for pos, row in enumerate(rows[1:]):
            r = dict(zip(rows[0], row))
            if d.format == "csv":
                kind = registers.FILE_TYPES.get(r.get("type"))
                uid, name, capacity = r["id"], r["ort"], r.get("Kapazität")
                lon, lat = map(float, (r.get("GEOM") or "POINT (0 0)")[7:-1].split())
                placed = (lon, lat) != (0, 0) and abs(lon) <= 180 and abs(lat) <= 90
            else:
                kind = registers.UTM_TYPES.get(r["Art_der_Anlage"])
                uid, name, capacity, placed = r["AnlagenNr"], r["AnlageNamen"], r["Anzahl_Stellplätze_gesamt"], r["POINT_X"] and r["POINT_Y"]
            if uid and name and placed and len(row) == len(rows[0]) and (kind or d.format == "xlsx"):
                want[d.payload_id, pos] = (uid, name, kind, int(capacity) if capacity not in (None, "", "-") else None)
    found = registers.import_register_files(spark, tables).collect()
    assert {(r.payload_id, r.pos): (r.uid, r.name, r.type, r.capacity) for r in found} == want and len(found) == len(want)
    assert all(45 < r.lat < 56 and 5 < r.lon < 16 for r in found)
