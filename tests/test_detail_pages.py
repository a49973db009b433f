"""Details from lots' own pages, and catalog layers merged by field."""
import re
from collections import Counter

import pytest
from test_guidance import metres, tables

from feedforge.operators.joins import merge_layers
from feedforge.plans import pages


def plain_page(content):
    """(name, capacity, address, latitude, longitude) of a detail page."""
    text = content.decode()
    beside = lambda label: (re.search(f"<div>{label}</div><div>(.*?)</div>", text) or [None, ""])[1].strip()
    number = lambda value: float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
    lat, lon = number(beside("Breitengrad")), number(beside("Längengrad"))
    if None in (lat, lon) or abs(lat) > 90 or abs(lon) > 180 or (lat, lon) == (0, 0):
        lat = lon = None
    address = (re.search("<h3>Adresse</h3><div>(.*?)</div>", text) or [None, ""])[1].strip()
    capacity = number(beside("Anzahl"))
    return re.search("<h1>(.*?)</h1>", text)[1].strip(), capacity and int(capacity), address or None, lat, lon


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_outdated_lots_equal_plain_comparison(spark, table_set):
    newest = {}
    for p in spark.read.parquet(f"{tables(table_set)}/detail_pages.parquet").collect():
        name, *values = plain_page(p.content)
        newest[p.source_id, name] = max(newest.get((p.source_id, name), (p.fetched_at, p.payload_id, values)), (p.fetched_at, p.payload_id, values),
                                        key=lambda x: x[:2])
    lots = spark.read.parquet(f"{tables(table_set)}/lot_catalog.parquet").collect()
    names, ids = [(r.source_id, (r.name or "").strip(" ")) for r in lots], [(r.source_id, r.lot_id) for r in lots]
    names_seen, ids_seen = Counter(names), Counter(ids)
    want = {}
    for r, name, lot in zip(lots, names, ids):
        if name not in newest or names_seen[name] > 1 or ids_seen[lot] > 1:
            continue
        _, payload, (capacity, address, lat, lon) = newest[name]
        known = None not in (r.latitude, r.longitude) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and (r.latitude, r.longitude) != (0, 0)
        changed = [what for what, differs in (
            ("capacity", capacity is not None and capacity != r.capacity), ("address", address and address != (r.address or "").strip(" ")),
            ("position", lat is not None and (not known or metres((lat, lon), (r.latitude, r.longitude)) > 50))) if differs]
        if changed:
            want[lot] = (payload, ",".join(changed), capacity, address, lat, lon)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in pages.find_outdated_lots(spark, tables(table_set)).collect()} == want and want


def test_listed_lots_get_their_details(spark):
    folder = tables("sf0.1")
    details = {(p.crawl_id, p.url.replace("http:", "https:")): plain_page(p.content)[1:]
               for p in spark.read.parquet(f"{folder}/detail_pages.parquet").collect()}
    rows = pages.join_detail_pages(spark, folder).collect()
    crawls = {p.payload_id: p.crawl_id for p in spark.read.parquet(f"{folder}/fetches.parquet").select("payload_id", "crawl_id").collect()}
    found = 0
    for r in rows:
        capacity, address, lat, lon = details.get((crawls[r.payload_id], r.detail_url), (None,) * 4)
        assert (r.address, r.capacity, r.latitude, r.longitude) == (address, capacity, lat, lon)
        found += address is not None
    assert found > 0.9 * len(details)


def test_layers_merge_by_supplied_field(spark):
    rows = [("a", 1, ["name", "capacity", "address"], "old", 5, "Street 1"), ("a", 2, ["name", "capacity"], "new", None, "ignored"),
            ("a", 3, ["address"], None, 9, "Street 2"), ("b", 1, ["name"], None, 7, None), ("c", 2, ["capacity"], "x", 3, None)]
    entries = spark.createDataFrame(rows, "lot string, layer int, supplied array<string>, name string, capacity int, address string")
    merged = merge_layers(entries, ["lot"], ["name", "capacity", "address"], ["layer"], {"name": "unnamed", "capacity": 0})
    assert {tuple(r) for r in merged.collect()} == {("a", "new", None, "Street 2"), ("b", None, 0, None), ("c", "unnamed", 3, None)}
