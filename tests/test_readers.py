"""Readers on hand-written payloads, odd ones included."""

import datetime as dt
import json

import pytest

from feedforge.plans import feeds
from payload_fixtures import write_fetches, xlsx_bytes


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def archive():
    flat = {"data": {"lots": [
        {"id": "a1", "free": 5, "total": 10, "state": " OPEN ", "time": "2024-03-04T09:00:00"},
        {"id": "a2", "free": "7", "total": None, "state": "störung", "time": "2024-03-04T09:00:00.5Z"},
        {"id": "a3", "free": "x", "state": "closed", "time": "2024-03-04T10:00:00+01:00"}]}}
    geo = ('# exported\n{"type": "FeatureCollection", "features": ['
           '{"type": "Feature", "properties": {"id": "g1", "name": "G 1", "total": 20, "free": 5, "state": "1"},'
           ' "geometry": {"type": "Point", "coordinates": [9.5, 48.25]}},'
           '{"type": "Feature", "properties": {"id": "g2", "state": "0"}, "geometry": null},'
           '{"type": "Feature", "properties": {"id": "g3"}, "geometry": {"type": "LineString", "coordinates": []}}]}')
    keyed = {"k1": {"objekt": {"name": " Haus ", "typ": "Parkhaus"}, "stellplaetze": 40,
                    "position": {"lat": 48.123456789, "lon": 9.000000051}, "id": "inner",
                    "dynamisch": {"kurzparker_frei": 3, "zeit": "2024-03-04T09:00:00"}},
             "k2": {"objekt": {"name": "Wiese", "typ": "Wiese"}}}
    pages = [{"totalCount": 3, "offset": 0, "items": [
                 {"id": "p1", "capacity": 9, "allocation": {"text": "bis 10", "valid": True}},
                 {"id": "p2", "allocation": {"text": "", "valid": True}}]},
             {"totalCount": 3, "offset": 2, "items": [
                 {"id": "p3", "allocation": {"text": "> 50", "valid": False}}]},
             {"totalCount": 1, "offset": 0, "items": [{"id": "q1", "allocation": {"text": "viele", "valid": True}}]}]
    datex = ('<?xml version="1.0"?><d2LogicalModel xmlns="http://datex2.eu/schema/2/2_0"><payloadPublication>'
             '<parkingFacilityStatus><parkingFacilityReference id="d1"/><totalNumberOfVacantParkingSpaces>4'
             '</totalNumberOfVacantParkingSpaces><parkingFacilityStatusTime>2024-03-04T09:00:00Z'
             '</parkingFacilityStatusTime><parkingFacilityStatus> Open </parkingFacilityStatus></parkingFacilityStatus>'
             '<parkingFacilityStatus><totalNumberOfVacantParkingSpaces>1</totalNumberOfVacantParkingSpaces>'
             '</parkingFacilityStatus>'
             '<parkingFacilityStatus><parkingFacilityReference id="d2"/><totalNumberOfOccupiedParkingSpaces>8'
             '</totalNumberOfOccupiedParkingSpaces><parkingFacilityStatus>broken</parkingFacilityStatus>'
             '</parkingFacilityStatus></payloadPublication></d2LogicalModel>')
    rss = ('<?xml version="1.0"?><rss version="2.0"><channel><title>P</title>'
           '<item><title>Parkhaus Süd / Weg 1</title><description>open / 12</description>'
           '<pubDate>Mon, 04 Mar 2024 10:00:00 +0100</pubDate></item>'
           '<item><title>Am Markt</title><description>Offen/?</description>'
           '<pubDate>Mon, 04 Mar 2024 09:00:00 +0000</pubDate></item>'
           '<item><title>Ohne</title><description>kein Wert</description></item></channel></rss>')
    csv_ok = ('frei;id;name;kategorie;y-koord;x-koord;strasse;stellplaetze\r\n'
              '3;c1;Platz 1;Parkhaus;48,5;9.25;"Weg 1\nHof";20\r\n'
              ';c2;"Platz; 2";Wiese;;;Weg 2;x\r\n')
    csv_missing = 'id;name;kategorie\r\nc3;Platz 3;Parkhaus\r\n'
    html = ('<html><body><p>Stand: 04.03.2024 10:00<br>Alle Angaben</p><div>Zeile</div>'
            '<table><tr><th>Name</th><th>Frei</th></tr>'
            '<tr class="green"><td><a href="/lots/1">Haus&nbsp;A</a></td><td> 12 </td>'
            '<tr><td>B<table><tr><td>inner</td></tr></table></td><td><a href="http://x.example.com/b#f">?</a></td></tr>'
            '</table><a>no href</a><a href="/lots/1">again</a></body></html>')
    workbook = xlsx_bytes([
        ["Name", "Identifikator", "Art der Anlage", "Breitengrad", "Längengrad", "Adresse", "Anzahl Stellplätze",
         "Gebührenpflichtig"],
        ["W 1", "w1", "Parkhaus", 9.5, 48.25, "Weg 1", 54.0, "ja"],
        [None, "sum", None, None, None, None, 99, None],
        ["W 2", "w2", "Parkplatz", None, None, None, 12.5, "nein"]])
    workbook_missing = xlsx_bytes([["Name", "Identifikator"], ["W 3", "w3"]])
    rows_ = [
        ("j1", "s", "c1", "json", "https://h.example.com/a", json.dumps(flat).encode()),
        ("j2", "s", "c2", "json", "https://h.example.com/a", b'{"data": {"lots": ['),
        ("j3", "s", "c3", "json", "https://h.example.com/a", json.dumps(keyed).encode()),
        ("p1", "s", "cp", "json", "https://h.example.com/p?o=0", json.dumps(pages[0]).encode()),
        ("p2", "s", "cp", "json", "https://h.example.com/p?o=2", json.dumps(pages[1]).encode()),
        ("p3", "s", "cq", "json", "https://h.example.com/p?o=0", json.dumps(pages[2]).encode()),
        ("g1", "s", "cg", "geojson", "https://h.example.com/g", geo.encode()),
        ("x1", "s", "cx", "xml", "https://h.example.com/x", datex.encode()),
        ("x2", "s", "cx2", "xml", "https://h.example.com/x", datex[:120].encode()),
        ("r1", "s", "cr", "rss", "https://h.example.com/r", rss.encode()),
        ("v1", "s", "cv", "csv", "https://h.example.com/v", csv_ok.encode("latin-1")),
        ("v2", "s", "cv2", "csv", "https://h.example.com/v", csv_missing.encode()),
        ("h1", "s", "ch", "html", "http://h.example.com/dir/page", html.encode()),
        ("w1", "s", "cw", "xlsx", "https://h.example.com/w", workbook),
        ("w2", "s", "cw2", "xlsx", "https://h.example.com/w", workbook_missing),
        ("w3", "s", "cw3", "xlsx", "https://h.example.com/w", b"PK-not-a-zip"),
        ("e1", "s", "ce", "json", "https://h.example.com/e", b""),
        ("f1", "s", "cf", "pdf", "https://h.example.com/f", b"%PDF-1.4 made up"),
        ("n1", "s", "cn", None, "https://h.example.com/n", b"{}"),
    ]
    return write_fetches(rows_)


def test_scan(spark, archive):
    got = {r.payload_id: (r.kind, r.ok) for r in feeds.scan_payload_archive(spark, archive).collect()}
    assert got["j1"] == ("json", True) and got["j2"] == ("json", False) and got["g1"] == ("geojson", True)
    assert got["e1"] == ("json", False) and got["f1"] == (None, False) and got["n1"] == (None, False)
    assert got["w1"] == ("xlsx", True)


def test_flat_json(spark, archive):
    rows_, rejects = feeds.json_readings(spark, archive)
    assert rows(rows_, "id", "num_free", "capacity", "status", "lot_timestamp", "num_occupied") == [
        ("a1", 5, 10, "open", dt.datetime(2024, 3, 4, 9), 5),
        ("a2", 7, None, "unknown", dt.datetime(2024, 3, 4, 9), None),
        ("a3", None, None, "closed", dt.datetime(2024, 3, 4, 9), None)]
    assert "j2" in {r.payload_id for r in rejects.collect()}


def test_geojson(spark, archive):
    got, rejects = feeds.geojson_lots(spark, archive)
    assert rows(got, "pos", "id", "status", "latitude", "longitude", "num_occupied") == [
        (0, "g1", "open", 48.25, 9.5, 15), (1, "g2", "closed", None, None, None)]
    assert [(r.payload_id, r.pos) for r in rejects.collect()] == [("g1", 2)]


def test_keyed_json(spark, archive):
    sites, realtime, rejects = feeds.keyed_sites(spark, archive)
    got = {r.uid: r for r in sites.collect()}
    assert set(got) == {"k1", "k2"}
    assert got["k1"].name == "Haus" and got["k1"].type == "CAR_PARK" and str(got["k1"].lat) == "48.1234568"
    assert str(got["k1"].lon) == "9.0000001" and got["k1"].realtime_free_capacity == 3
    assert got["k2"].type is None and [r.uid for r in rejects.collect()] == ["k2"]


def test_paged_json(spark, archive):
    got, failed, incomplete = feeds.paged_readings(spark, archive)
    assert rows(got, "crawl_id", "pos", "id", "status", "num_free", "complete") == [
        ("cp", 0, "p1", "open", 5, True), ("cp", 1, "p2", "error", None, True),
        ("cp", 2, "p3", "nodata", 51, True)]
    assert [(r.crawl_id, r.unmapped_band) for r in failed.collect()] == [("cq", "viele")]


def test_datex_status(spark, archive):
    got, rejects = feeds.datex_status(spark, archive)
    assert rows(got, "pos", "id", "num_free", "num_occupied", "status", "lot_timestamp") == [
        (0, "d1", 4, None, "open", dt.datetime(2024, 3, 4, 9)), (1, "d2", None, 8, "unknown", None)]
    assert [r.payload_id for r in rejects.collect()] == ["x2"]


def test_datex_status_below_the_extension(spark):
    status = '<parkingFacilityStatus><parkingFacilityReference id="{}"/></parkingFacilityStatus>'
    table = "<parkingFacilityTableStatusPublication>{}</parkingFacilityTableStatusPublication>"
    body = ("<d2LogicalModel><payloadPublication><genericPublicationExtension>"
            + table.format(status.format("e1") + status.format("e2")) + table.format(status.format("e3"))
            + "</genericPublicationExtension></payloadPublication></d2LogicalModel>")
    none = "<d2LogicalModel><payloadPublication/></d2LogicalModel>"
    archive = write_fetches([(name, "s", "c", "xml", "https://h.example.com/x", text.encode())
                             for name, text in (("x1", body), ("x2", none))])
    got, rejects = feeds.datex_status(spark, archive)
    assert rows(got, "pos", "id", "status") == [(0, "e1", "unknown"), (1, "e2", "unknown"), (2, "e3", "unknown")]
    assert rejects.count() == 0


def test_rss_and_text_fields(spark, archive):
    got, _ = feeds.rss_readings(spark, archive)
    assert rows(got, "pos", "id", "name", "status", "num_free", "lot_timestamp") == [
        (0, "sparkhaussued", "Parkhaus Süd", "open", 12, dt.datetime(2024, 3, 4, 9)),
        (1, "sammarkt", "Am Markt", "unknown", None, dt.datetime(2024, 3, 4, 9)),
        (2, "sohne", "Ohne", "unknown", None, None)]
    fields = feeds.extract_text_fields(spark, archive)
    assert rows(fields, "pos", "word", "free") == [(0, "open", 12), (1, "Offen", None), (2, None, None)]


def test_csv(spark, archive):
    got, rejects = feeds.csv_sites(spark, archive)
    assert rows(got, "pos", "id", "name", "type", "latitude", "longitude", "address", "capacity", "num_free") == [
        (0, "c1", "Platz 1", "garage", 48.5, 9.25, "Weg 1, Hof", 20, 3),
        (1, "c2", "Platz; 2", None, None, None, "Weg 2", None, None)]
    reason = {r.payload_id: r.reason for r in rejects.collect()}
    assert set(reason) == {"v2"} and "y-koord" in reason["v2"] and "frei" in reason["v2"]


def test_html(spark, archive):
    tables = feeds.extract_html_tables(spark, archive)
    assert rows(tables, "pos", "cells", "is_header", "row_class", "link") == [
        (0, ["Name", "Frei"], True, None, None),
        (1, ["Haus A", "12"], False, "green", "/lots/1"),
        (2, ["Binner", "?"], False, None, "http://x.example.com/b#f"),
        (3, ["inner"], False, None, None)]
    text = feeds.extract_page_text(spark, archive).first()
    # A text-only div ends its line; it does not start a new one.
    assert text.text.split("\n") == ["Stand: 04.03.2024 10:00", "Alle AngabenZeile",
                                      "NameFreiHaus\xa0A 12 Binner?no hrefagain"]
    assert text.n_lines == 3
    assert text.stand == "04.03.2024 10:00"
    links = feeds.extract_links(spark, archive)
    assert rows(links, "link", "n") == [("https://h.example.com/lots/1", 2), ("https://x.example.com/b#f", 1)]


def test_workbooks(spark, archive):
    got, rejects = feeds.xlsx_rows(spark, archive)
    assert rows(got, "row_num", "identifikator", "name", "breitengrad", "anzahl_stellplaetze") == [
        (2, "w1", "W 1", "9.5", "54"), (4, "w2", "W 2", None, "12.5")]
    reasons = {r.payload_id: r.reason for r in rejects.collect()}
    assert set(reasons) == {"w2", "w3"} and "Adresse" in reasons["w2"]
