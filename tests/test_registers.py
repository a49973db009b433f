"""Register documents against plain parsers over whole tables, and hand-made hard cases."""
import datetime as dt
import json
import os
import xml.etree.ElementTree as ET

import pytest

from feedforge.functions.geo import utm_to_wgs84
from feedforge.plans import registers

SCHEMA = "payload_id string, source_id string, crawl_id string, fetched_at timestamp, url string, format string, content binary"


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_documents(spark, folder, kind, *texts):
    rows = [(f"p{i}", "s", "c", None, "u", kind, text.encode()) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/feed_documents.parquet")
    return str(folder)


def utc(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None) if text else None


def plain_register(documents):
    static, live = {}, {}
    for document in documents:
        try:
            root = ET.fromstring(document.content)
        except ET.ParseError:
            continue
        for e in root.iter():
            e.tag = e.tag.split("}")[-1]
        published = root.findtext(".//publicationTime")
        text = lambda e, *names: next((found.text for name in names if (found := e.find(f".//{name}")) is not None), None)
        for pos, e in enumerate(root.iter()):
            if e.tag in ("parkingFacility", "parkingRecord"):
                capacity = text(e, "totalParkingCapacity", "parkingNumberOfSpaces")
                if capacity is not None and not capacity.isdecimal():
                    continue
                order = utc(text(e, "parkingFacilityRecordVersionTime", "parkingRecordVersionTime") or published), document.payload_id, pos
                utm = e.find(".//locationForDisplay") is not None
                row = (text(e, "value").strip(), capacity and int(capacity), utm, text(e, "latitude"), text(e, "longitude"))
                key = document.source_id, e.get("id")
                static[key] = max(static.get(key, (order, row)), (order, row), key=lambda x: x[0])
            reference = next((c for c in e if c.tag in ("parkingFacilityReference", "parkingRecordReference")), None)
            if e.tag in ("parkingFacilityStatus", "parkingRecordStatus") and reference is not None:
                at = utc(text(e, "parkingFacilityStatusTime", "parkingStatusOriginTime") or published)
                states = [s.text for name in ("parkingFacilityStatus", "parkingSiteOpeningStatus") for s in e.findall(name)]
                free, room, taken = (text(e, n) for n in ("totalNumberOfVacantParkingSpaces", "parkingNumberOfSpacesOverride", "parkingNumberOfOccupiedSpaces"))
                free = int(free) if free else int(room) - int(taken) if room and taken else None
                row = ("open" if "open" in states else "closed" if "closed" in states else "nodata", free, at)
                key, order = (document.source_id, reference.get("id")), (at, document.payload_id, pos)
                live[key] = max(live.get(key, (order, row)), (order, row), key=lambda x: x[0])
    return {key: (*row, *live.get(key, (None, (None, None, None)))[1]) for key, (_, row) in static.items()}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_datex_register_equals_plain_parser(spark, table_set):
    documents = spark.read.parquet(f"{tables(table_set)}/feed_documents.parquet").filter("format = 'xml'").collect()
    want = plain_register(documents)
    found = {(r.source_id, r.uid): r for r in registers.build_datex_register(spark, tables(table_set)).collect()}
    assert found.keys() == want.keys() and len(want) > 100
    utm = [(*key, float(row[4]), float(row[3])) for key, row in want.items() if row[2] and row[3]]
    points = spark.createDataFrame(utm, "s string, u string, e double, n double")
    degrees = {(r.s, r.u): (r.lat, r.lon) for r in points.select("s", "u", *[c.alias(n) for c, n in zip(utm_to_wgs84(points.e, points.n), ("lat", "lon"))]).collect()}
    for key, (name, capacity, _, lat, lon, status, free, at) in want.items():
        r = found[key]
        lat, lon = degrees.get(key, (lat and float(lat), lon and float(lon)))
        assert (r.name, r.capacity, r.status, r.num_free, r.status_at) == (name, capacity, status, free, at)
        assert (r.lat, r.lon) == (pytest.approx(lat, abs=1e-9), pytest.approx(lon, abs=1e-9))
        assert r.lat is None or 45 < r.lat < 56


def test_datex_rejects_and_assigned_spaces(spark, tmp_path):
    record = '<parkingFacility id="{}"><parkingFacilityName> A </parkingFacilityName><totalParkingCapacity>{}</totalParkingCapacity>{}</parkingFacility>'
    spaces = "".join(f"<a><a><d><personTypeForWhichSpacesAssigned>{kind}</personTypeForWhichSpacesAssigned></d>"
                     f"<numberOfAssignedParkingSpaces>{n}</numberOfAssignedParkingSpaces></a></a>"
                     for kind, n in (("disabled", 1), ("women", 2), ("disabled", 3), ("staff", 9)))
    folder = write_documents(spark, tmp_path, "xml", f"<x:r xmlns:x='urn:x'>{record.format('a', 5, spaces)}{record.format('b', 'unbekannt', '')}</x:r>",
                             "<r><parkingFacility", "", f"<r>{record.format('c', 7, '<latitude>5496205.8</latitude>')}</r>")
    assert {r.uid for r in registers.build_datex_register(spark, folder, f"{tmp_path}/out").collect()} == {"a", "c"}
    site = spark.read.parquet(f"{tmp_path}/out/sites").filter("uid = 'a'").first()
    assert (site.name, site.capacity_disabled, site.capacity_woman, site.capacity_family) == ("A", 3, 2, None)
    rejects = {(r.payload_id, r.uid): r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()}
    assert rejects == {("p0", "b"): "capacity is no whole number: unbekannt", ("p1", None): "malformed_xml", ("p2", None): "malformed_xml"}


def plain_station(site):
    """The row of one element, or None where it is rejected."""
    number = lambda value: type(value) is int and value >= 0 or isinstance(value, str) and value.isdecimal()
    names = [n["name"] for n in site.get("name") or [] if n["context"] == "NAME"]
    address = site.get("address") or {}
    parts = [address.get(part) for part in ("streetAndNumber", "zip", "city")]
    location = address.get("location") or {}
    kind = registers.STATION_TYPES.get((site.get("type") or {}).get("name"))
    totals = site.get("capacity") or []
    if (not number(site.get("id")) or not names or names[0] is None or None in parts or kind is None
            or None in (location.get("latitude"), location.get("longitude")) or not all(number(c.get("total")) for c in totals)):
        return None
    last = {c["type"]: int(c["total"]) for c in totals}
    hours = (site.get("access") or {}).get("openingHours") or {}
    return (str(site["id"]), names[0], kind, f"{parts[0]}, {parts[1]} {parts[2]}", float(location["latitude"]), float(location["longitude"]),
            last.get("PARKING"), last.get("HANDICAPPED_PARKING"), "24/7" if hours.get("is24h") is True else None)


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_station_inventories_equal_plain_parser(spark, tmp_path, table_set):
    want, rejected = set(), set()
    for document in spark.read.parquet(f"{tables(table_set)}/feed_documents.parquet").filter("format = 'json'").collect():
        try:
            sites = json.loads(document.content)["_embedded"]
        except ValueError:
            rejected.add((document.payload_id, None))
            continue
        for pos, site in enumerate(sites):
            row = plain_station(site)
            if row:
                want.add((document.payload_id, document.source_id, pos, *row))
            else:
                rejected.add((document.payload_id, pos))
    found = registers.import_station_inventories(spark, tables(table_set), f"{tmp_path}/rejects")
    assert {tuple(r) for r in found.collect()} == want and want
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert {(r.payload_id, r.pos) for r in rejects} == rejected and all(r.reason for r in rejects)


def plain_versions(documents):
    """Versions of each lot of the WFS registers, by walking through its listings."""
    listings, versions = {}, {}
    for document in sorted(documents, key=lambda d: (d.fetched_at, d.payload_id)):
        try:
            root = ET.fromstring(document.content)
        except ET.ParseError:
            continue
        if not root.tag.endswith("}FeatureCollection"):
            continue
        for member in (e for e in root if e.tag.endswith("}featureMember")):
            values = {e.tag.split("}")[-1]: (e.text or "").strip() for e in member.iter()}
            capacity = values.get("stellplaetze_gesamt")
            details = (values["name"], capacity and int(capacity), values.get("situation") != "keine Auslastungsdaten", values.get("pos"))
            address = values.get("einfahrt") or " ".join(values[k] for k in ("strasse", "hausnr") if k in values)
            listings.setdefault((document.source_id, values["id"]), {})[document.payload_id] = (document.fetched_at, details, address.lstrip(" ,"))
    for key, lot in listings.items():
        found = versions.setdefault(key, [])
        for at, details, address in lot.values():
            if not found or found[-1][1] != details:
                found.append([at, details, address])
            found[-1][2] = address
    return versions


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_lot_history_equals_a_walk_through_listings(spark, table_set):
    versions = plain_versions(spark.read.parquet(f"{tables(table_set)}/feed_documents.parquet").filter("format = 'xml'").collect())
    want = {(*key, i + 1): (v[0], lot[i + 1][0] if i + 1 < len(lot) else None, *v[1][:3], v[1][3] is not None, v[2])
            for key, lot in versions.items() for i, v in enumerate(lot)}
    found = {(r.source_id, r.uid, r.version): r for r in registers.track_lot_history(spark, tables(table_set)).collect()}
    assert {k: (r.valid_from, r.valid_to, r.name, r.capacity, r.live, r.lat is not None, r.address) for k, r in found.items()} == want and want
    assert all(r.lat is None or 45 < r.lat < 56 and 5 < r.lon < 16 for r in found.values())


def test_readings_from_wfs_and_flat_lists(spark, tmp_path):
    member = "<g:featureMember><p><name>P 1</name><stellplaetze_gesamt>9</stellplaetze_gesamt>{}</p></g:featureMember>"
    wfs = f"<g:FeatureCollection xmlns:g='urn:g'>{member.format('<frei>4</frei><status>frei</status><einfahrt>, Am Markt 1</einfahrt><received>11.03.2024, 21:54</received><g:Point><g:pos>500000 5427936.5</g:pos></g:Point>')}{member.format('<strasse>Weg</strasse><hausnr>2</hausnr>')}</g:FeatureCollection>"
    flat = "<l><zeitstempel>19.04.2024 20:14:53</zeitstempel><parkhaus><name>H</name><aktuell>3</aktuell><gesamt>5</gesamt><status>Geschlossen</status></parkhaus></l>"
    rows = registers.import_xml_readings(spark, write_documents(spark, tmp_path, "xml", wfs, flat, "<l"), f"{tmp_path}/rejects").orderBy("payload_id", "pos").collect()
    assert [(r.status, r.num_free, r.num_occupied, r.capacity, r.address, r.lot_timestamp) for r in rows] == [
        ("open", 4, 5, 9, "Am Markt 1", dt.datetime(2024, 3, 11, 21, 54)), ("nodata", None, None, 9, "Weg 2", None),
        ("closed", 2, 3, 5, None, dt.datetime(2024, 4, 19, 20, 14, 53))]
    assert (rows[0].latitude, rows[0].longitude) == (pytest.approx(49.0, abs=.01), pytest.approx(9.0))
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1
