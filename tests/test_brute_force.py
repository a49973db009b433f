"""Jobs without reference SQL against brute-force Python versions of their
definitions, over whole tables (the regular set and the odd set)."""

import datetime as dt
import json
import os
import re
import unicodedata
import zoneinfo

import pyarrow.parquet as pq
import pytest

from feedforge.plans import feeds, readings, realtime

SETS = ["sf0.01", "odd"]


def table(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=SETS)
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


# ---------------------------------------------------------------- times

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?")
SPACED = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
DOTTED = re.compile(r"(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})")
RFC = re.compile(r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                 r"(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})")
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def parse_observed(text, zone):
    if text is None:
        return None
    text = text.strip()
    zone = "Europe/Berlin" if zone is None else zone.strip()
    try:
        tz = zoneinfo.ZoneInfo(zone)
    except Exception:
        return None
    try:
        if m := ISO.fullmatch(text):
            y, mo, d, h, mi, s = map(int, m.groups()[:6])
            wall, off = dt.datetime(y, mo, d, h, mi, s), m.group(8)
            if off:
                if off == "Z":
                    return wall.replace(tzinfo=dt.timezone.utc)
                sign = -1 if off[0] == "-" else 1
                digits = off[1:].replace(":", "")
                delta = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
                return wall.replace(tzinfo=dt.timezone(sign * delta))
        elif m := SPACED.fullmatch(text):
            wall = dt.datetime(*map(int, m.groups()))
        elif m := DOTTED.fullmatch(text):
            d, mo, y, h, mi = map(int, m.groups())
            wall = dt.datetime(y, mo, d, h, mi)
        elif m := RFC.fullmatch(text):
            d, mon, y, h, mi, s, sign, oh, om = m.groups()
            wall = dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(h), int(mi), int(s))
            delta = dt.timedelta(hours=int(oh), minutes=int(om))
            return wall.replace(tzinfo=dt.timezone(-delta if sign == "-" else delta))
        else:
            return None
    except ValueError:
        return None
    a, b = wall.replace(tzinfo=tz, fold=0), wall.replace(tzinfo=tz, fold=1)
    if a.utcoffset() != b.utcoffset():
        return None
    if a.astimezone(dt.timezone.utc).astimezone(tz).replace(tzinfo=None) != wall:
        return None
    return a


def test_normalize_timestamps(spark, tables):
    zones = {r["source_id"]: r["timezone"] for r in table(tables, "feeds")}
    want = {}
    for r in table(tables, "occupancy"):
        t = parse_observed(r["observed_text"], zones.get(r["source_id"]))
        want.setdefault((r["payload_id"], r["pos"], r["lot_id"]), []).append(
            None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None))
    got = {}
    for r in readings.normalize_timestamps(spark, tables).collect():
        got.setdefault((r.payload_id, r.pos, r.lot_id), []).append(r.observed_at)
        assert r.bad == (r.observed_at is None)
    assert got.keys() == want.keys()
    for k in want:
        assert sorted(got[k], key=str) == sorted(want[k], key=str), k


# ---------------------------------------------------------------- slugs

def slug(prefix, name):
    s = f"{prefix}-{name}".lower().replace("ß", "ss")
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^A-Za-z0-9\t\n]+", "-", s).strip("-")
    return s[:64]


# ---------------------------------------------------------------- payload scan

KINDS = {"json", "geojson", "csv", "xml", "rss", "html", "xlsx"}


def test_scan_payload_archive(spark, tables):
    want = {}
    for r in table(tables, "fetches"):
        kind = r["format"] if r["format"] in KINDS else None
        content = r["content"]
        ok = kind is not None and len(content) > 0
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            text = None
        if ok and kind in ("json", "geojson"):
            body = text if text is not None else content.decode("latin-1")
            body = "\n".join(line for line in body.split("\n") if not line.startswith("#"))
            try:
                json.loads(body)
            except ValueError:
                ok = False
        want[r["payload_id"]] = (kind, len(content), ok, None if kind == "xlsx" else text)
    got = {r.payload_id: (r.kind, r.n_bytes, r.ok, r.text) for r in feeds.scan_payload_archive(spark, tables).collect()}
    assert got == want


# ---------------------------------------------------------------- record documents

def iso_z(t):
    t = t.astimezone(dt.timezone.utc)
    s = t.strftime("%Y-%m-%dT%H:%M:%S")
    return s + (f".{t.microsecond:06d}" if t.microsecond else "") + "Z"


def test_export_records_json(spark, tables):
    want = []
    for r in table(tables, "status_records"):
        if r["uid"] is None:
            continue
        doc = {k: (iso_z(v) if isinstance(v, dt.datetime) else v) for k, v in r.items()
               if k not in ("payload_id", "source_id") and v is not None}
        want.append((r["payload_id"], r["source_id"], r["uid"], json.dumps(doc, sort_keys=True)))
    got = [(r.payload_id, r.source_id, r.uid, json.dumps(json.loads(r.doc), sort_keys=True))
           for r in realtime.export_records_json(spark, tables).collect()]
    assert sorted(got) == sorted(want)


# ---------------------------------------------------------------- JSON readers

def decoded(content):
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def utc_text(v):
    t = parse_observed(v, "UTC") if isinstance(v, str) else None
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def payloads(tables, fmt):
    return [r for r in table(tables, "fetches") if r["format"] == fmt]


def test_import_json_readings(spark, tables):
    want = []
    for r in payloads(tables, "json"):
        try:
            body = json.loads(decoded(r["content"]))
            lots = body["data"]["lots"]
            assert isinstance(lots, list)
        except Exception:
            continue
        for pos, e in enumerate(lots):
            free, cap = as_int(e.get("free")), e.get("total") if isinstance(e.get("total"), int) else None
            st = str(e.get("state")).strip().lower() if isinstance(e.get("state"), str) else None
            want.append((r["payload_id"], pos, e.get("id"), free, cap,
                         st if st in ("open", "closed", "unknown", "nodata", "error") else "unknown",
                         utc_text(e.get("time")), None if free is None or cap is None else cap - free))
    got = [(g.payload_id, g.pos, g.id, g.num_free, g.capacity, g.status, g.lot_timestamp, g.num_occupied)
           for g in feeds.import_json_readings(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_import_geojson_readings(spark, tables):
    want = []
    for r in payloads(tables, "geojson"):
        text = "\n".join(x for x in decoded(r["content"]).split("\n") if not x.startswith("#"))
        try:
            body = json.loads(text)
            features = body["features"]
            assert isinstance(body, dict) and isinstance(features, list)
        except Exception:
            continue
        for pos, f in enumerate(features):
            p, g = f.get("properties") or {}, f.get("geometry")
            if g is not None and g.get("type") != "Point":
                continue
            lon, lat = (g["coordinates"][0], g["coordinates"][1]) if g is not None else (None, None)
            cap = p.get("total") if isinstance(p.get("total"), int) else None
            free = p.get("free") if isinstance(p.get("free"), int) else None
            st = {"1": "open", "0": "closed"}.get(p.get("state"), "unknown")
            want.append((r["payload_id"], pos, p.get("id"), cap, free, st, lat, lon,
                         None if cap is None or free is None else cap - free))
    got = [(g.payload_id, g.pos, g.id, g.capacity, g.num_free, g.status, g.latitude, g.longitude, g.num_occupied)
           for g in feeds.import_geojson_readings(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_import_keyed_json_sites(spark, tables):
    from decimal import ROUND_HALF_EVEN, Decimal

    def q7(v):
        return None if v is None else Decimal(repr(v)).quantize(Decimal("1e-7"), ROUND_HALF_EVEN)

    want = []
    for r in payloads(tables, "json"):
        try:
            body = json.loads(decoded(r["content"]))
        except Exception:
            continue
        if not isinstance(body, dict) or not all(isinstance(v, dict) and "objekt" in v for v in body.values()):
            continue
        for key, rec in body.items():
            obj, pos_, dyn = rec.get("objekt") or {}, rec.get("position") or {}, rec.get("dynamisch") or {}
            name = obj.get("name")
            want.append((r["payload_id"], key, name.strip() if isinstance(name, str) else None,
                         {"Parkplatz": "ON_STREET", "Parkhaus": "CAR_PARK", "Parkgarage": "UNDERGROUND"}.get(obj.get("typ")),
                         rec.get("stellplaetze"), q7(pos_.get("lat")), q7(pos_.get("lon")),
                         dyn.get("kurzparker_frei"), utc_text(dyn.get("zeit"))))
    got = [(g.payload_id, g.uid, g.name, g.type, g.capacity, g.lat, g.lon, g.realtime_free_capacity,
            g.realtime_data_updated_at) for g in feeds.import_keyed_json_sites(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_import_paged_json_readings(spark, tables):
    bands = {"bis 10": 5, "> 10": 11, "> 30": 31, "> 50": 51}
    crawls = {}
    for r in payloads(tables, "json"):
        try:
            body = json.loads(decoded(r["content"]))
            assert isinstance(body, dict) and "totalCount" in body and "offset" in body
            assert isinstance(body["items"], list)
        except Exception:
            continue
        crawls.setdefault((r["crawl_id"], r["source_id"]), []).append(body)
    want = []
    for (crawl, source), pages in crawls.items():
        rows, failed = [], False
        for page in pages:
            for i, it in enumerate(page["items"]):
                alloc = it.get("allocation") or {}
                text, valid = alloc.get("text"), alloc.get("valid") is True
                if text not in (None, "") and text not in bands:
                    failed = True
                free = bands.get(text) if text not in (None, "") else None
                status = ("error" if text in (None, "") else "open") if valid else "nodata"
                rows.append((crawl, source, page["offset"] + i, it.get("id"), it.get("capacity"), status, free))
        if failed:
            continue
        complete = len(rows) == max(p["totalCount"] for p in pages)
        want += [row + (complete,) for row in rows]
    got = [(g.crawl_id, g.source_id, g.pos, g.id, g.capacity, g.status, g.num_free, g.complete)
           for g in feeds.import_paged_json_readings(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


# ---------------------------------------------------------------- XML readers

def xml_root(content):
    import xml.etree.ElementTree as ET
    try:
        return ET.fromstring(content)
    except ET.ParseError:
        return None


def local(tag):
    return tag.rsplit("}", 1)[-1]


def test_import_rss_readings(spark, tables):
    from feedforge.functions.text import LEGACY_DELETED

    def legacy(prefix, name):
        s = (prefix + name).lower()
        for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
            s = s.replace(a, b)
        return "".join(c for c in s if c not in LEGACY_DELETED)

    want = []
    for r in payloads(tables, "rss"):
        root = xml_root(r["content"])
        if root is None:
            continue
        for pos, item in enumerate(root.iter("item")):
            title = item.findtext("title") or ""
            name = title.split(" / ", 1)[0].strip()
            desc = item.findtext("description") or ""
            m = re.fullmatch(r"(.*?)\s*/\s*(.*)", desc.strip())
            word = m.group(1).strip().lower() if m else ""
            value = m.group(2).strip() if m else ""
            date = utc_text((item.findtext("pubDate") or "").strip())
            want.append((r["payload_id"], pos, legacy(r["source_id"], name), name,
                         word if word in ("open", "closed", "nodata") else "unknown",
                         int(value) if value.isdigit() else None, date))
    got = [(g.payload_id, g.pos, g.id, g.name, g.status, g.num_free, g.lot_timestamp)
           for g in feeds.import_rss_readings(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_import_datex_status(spark, tables):
    want = []
    for r in payloads(tables, "xml"):
        root = xml_root(r["content"])
        if root is None:
            continue
        pos = 0
        for el in root.iter():
            if local(el.tag) != "parkingFacilityStatus":
                continue
            ref = next((c for c in el if local(c.tag) == "parkingFacilityReference"), None)
            if ref is None:
                continue
            kids = {local(c.tag): c for c in el}
            def num(name):
                c = kids.get(name)
                return as_int(c.text) if c is not None and c.text else None
            st_el = kids.get("parkingFacilityStatus")
            st = (st_el.text or "").strip().lower() if st_el is not None else ""
            t = kids.get("parkingFacilityStatusTime")
            want.append((r["payload_id"], pos, ref.get("id"), num("totalNumberOfVacantParkingSpaces"),
                         num("totalNumberOfOccupiedParkingSpaces"),
                         utc_text((t.text or "").strip()) if t is not None else None,
                         st if st in ("open", "closed", "nodata") else "unknown"))
            pos += 1
    got = [(g.payload_id, g.pos, g.id, g.num_free, g.num_occupied, g.lot_timestamp, g.status)
           for g in feeds.import_datex_status(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


# ---------------------------------------------------------------- CSV

def test_import_csv_sites(spark, tables):
    import csv
    import io

    required = ["id", "name", "kategorie", "y-koord", "x-koord", "strasse", "stellplaetze", "frei"]

    def num(v):
        v = (v or "").strip()
        return float(v.replace(",", ".")) if re.fullmatch(r"[+-]?(\d+([.,]\d*)?|[.,]\d+)", v) else None

    want = []
    for r in payloads(tables, "csv"):
        text = decoded(r["content"]).lstrip("﻿")
        rows = [row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";")
                if any(c.strip() for c in row)]
        if not rows:
            continue
        header = [h.strip() for h in rows[0]]
        if any(h not in header for h in required):
            continue
        idx = {h: header.index(h) for h in required}
        for pos, row in enumerate(rows[1:]):
            def cell(h):
                i = idx[h]
                return row[i] if i < len(row) and row[i] != "" else None
            kat = cell("kategorie")
            street = cell("strasse")
            want.append((r["payload_id"], pos, cell("id"), cell("name"),
                         "garage" if kat is not None and kat.strip() == "Parkhaus" else None,
                         num(cell("y-koord")), num(cell("x-koord")),
                         None if street is None else re.sub(r"\r?\n", ", ", street),
                         as_int(cell("stellplaetze")), as_int(cell("frei"))))
    got = [(g.payload_id, g.pos, g.id, g.name, g.type, g.latitude, g.longitude, g.address, g.capacity, g.num_free)
           for g in feeds.import_csv_sites(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_realtime_status_keeps_sub_capacities(spark, tables):
    full = realtime.import_realtime_status(spark, tables)
    assert tuple(full.columns) == realtime.REALTIME_COLUMNS and len(full.columns) == 21
    source = pq.read_table(os.path.join(tables, "status_records.parquet")).to_pylist()
    passing = {tuple(r.values()) for r in source
               if r["uid"] is not None and r["realtime_data_updated_at"] is not None
               and all(r[c] is None or r[c] >= 0 for c in realtime.REALTIME_COUNT_COLUMNS)}
    plain = ("payload_id", "source_id", "uid") + realtime.REALTIME_COUNT_COLUMNS
    names = list(source[0].keys())
    want = {tuple(row[names.index(c)] for c in plain) for row in passing}
    got = {tuple(r[c] for c in plain) for r in full.collect()}
    assert got == want
    assert full.count() == len(passing)
