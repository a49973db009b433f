"""One lot catalog rebuilt from everything that describes lots.

Every archived listing, register, workbook and detail page becomes entries that say which
fields they supply; the entries of a lot are then merged by field in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.numbers import parse_decimal, parse_int
from feedforge.functions.text import classify_by_keywords, legacy_id, map_values, utrim
from feedforge.operators.joins import merge_layers
from feedforge.operators.nearby import valid_position
from feedforge.plans import feeds, pages, registers
from feedforge.sources.tables import read_table

FIELDS = {"name": "string", "type": "string", "public_url": "string", "address": "string", "capacity": "int",
          "has_live_capacity": "boolean", "latitude": "double", "longitude": "double"}
CATALOG, LISTING, DETAILS = range(3)


def _entries(rows: DataFrame, layer: int, lot_id: Column, **fields: Column) -> DataFrame:
    """Entries of one kind of document; ``supplied`` may narrow the given fields by row."""
    given = fields.pop("supplied", F.array(*map(F.lit, fields)))
    return rows.select(
        "payload_id", "source_id", lot_id.alias("lot_id"), F.lit(layer).alias("layer"), given.alias("supplied"),
        *[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FIELDS.items()])


def _listings(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    col, same = F.col, lambda *names: {n: F.col(n) for n in names}
    place = {"latitude": col("lat"), "longitude": col("lon")}
    loose = lambda strict: F.coalesce(map_values(strict, vocab.SITE_TO_LOT_TYPE), F.lit("unknown"))
    located = same("name", "capacity", "latitude", "longitude")
    geojson, csv, keyed = (read(spark, tables_dir)[0] for read in (feeds.geojson_lots, feeds.csv_sites, feeds.keyed_sites))
    sheets, _ = feeds.xlsx_rows(spark, tables_dir)
    datex, _ = registers.datex_elements(registers.documents_of(spark, tables_dir, "xml"))
    stations, _ = registers.station_sites(registers.documents_of(spark, tables_dir, "json"))
    return [
        _entries(geojson, LISTING, col("id"), **located, **same("address")),
        _entries(csv, LISTING, col("id"), **located, **same("address", "type")),
        _entries(keyed, LISTING, col("uid"), **same("name", "capacity"), type=loose(col("type")), **place),
        _entries(pages.import_html_readings(spark, tables_dir), LISTING, col("id"), **same("name", "capacity", "address", "public_url")),
        # The standard workbook heads its longitudes with Breitengrad and its latitudes with Längengrad.
        _entries(sheets, LISTING, col("identifikator"), name=col("name"), address=col("adresse"), capacity=parse_int(col("anzahl_stellplaetze")),
                 type=loose(map_values(col("art_der_anlage"), vocab.WORKBOOK_SITE_TYPES)),
                 latitude=parse_decimal(col("laengengrad")), longitude=parse_decimal(col("breitengrad"))),
        _entries(datex.filter("part = 'static' AND reason IS NULL"), LISTING, col("uid"), **same("name", "capacity"), **place),
        _entries(stations, LISTING, col("uid"), **same("name", "address", "capacity"), type=loose(col("type")), **place),
    ]


def catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of all layers with the time they were fetched: the stored catalog, listings of
    every format, and details from lots' own pages."""
    stored = read_table(spark, tables_dir, "lot_catalog").withColumn("payload_id", F.lit(None).cast("string"))
    details = pages.lot_details(spark, tables_dir).filter("name IS NOT NULL")
    found = [_entries(stored, CATALOG, F.col("lot_id"), **{name: F.col(name) for name in FIELDS}), *_listings(spark, tables_dir),
             _entries(details, DETAILS, legacy_id(F.col("source_id"), F.col("name")), supplied=F.col("supplied"),
                      **{name: F.col(name) for name in ("address", "capacity", "latitude", "longitude")})]
    entries = found[0]
    for more in found[1:]:
        entries = entries.unionByName(more)
    times = [read_table(spark, tables_dir, name, ["payload_id", "fetched_at"]) for name in ("fetches", "feed_documents", "detail_pages")]
    return entries.filter("lot_id IS NOT NULL").join(times[0].unionByName(times[1]).unionByName(times[2]), "payload_id", "left")


def rebuild_lot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every lot of the known sources that any archived document or the stored catalog names.

    Each field comes from the uppermost layer that supplies it, null or not: details from the
    lot's own page, then listings, then the stored catalog, each by its latest document.
    Otherwise the type follows from the name, and the public address is the source's.  Impossible
    positions become null.
    """
    merged = merge_layers(catalog_entries(spark, tables_dir), ["source_id", "lot_id"], FIELDS, ["layer", "fetched_at", "payload_id"],
                          {"has_live_capacity": False})
    sources = read_table(spark, tables_dir, "feeds", ["source_id", F.col("public_url").alias("source_page")])
    known = valid_position(F.col("latitude"), F.col("longitude"))
    name = F.when(utrim(F.col("name")) != "", utrim(F.col("name")))
    kind = F.when(F.col("type").isin(*[t for t in vocab.LOT_TYPES if t != "unknown"]), F.col("type"))
    return merged.join(sources, "source_id").withColumns({
        "name": F.coalesce(name, "lot_id"), "type": F.coalesce(kind, classify_by_keywords(F.col("type")), classify_by_keywords(name), F.lit("unknown")),
        "public_url": F.coalesce(F.nullif("public_url", F.lit("")), F.nullif("source_page", F.lit(""))), "address": F.nullif("address", F.lit("")),
        "latitude": F.when(known, F.col("latitude")), "longitude": F.when(known, F.col("longitude"))}).select("source_id", "lot_id", *FIELDS)
