"""Import jobs over the archive of fetched payloads (``fetches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.geo import rounded_decimal
from feedforge.functions.text import map_values
from feedforge.functions.times import with_parsed_time
from feedforge.operators.cleaning import normalize_status
from feedforge.sources.json_feeds import keyed_records, parse_body, records_at, vget, vint
from feedforge.sources.payloads import PAYLOAD_COLUMNS, scan_payloads
from feedforge.sources.tables import read_table, spread


def fetches_of(spark: SparkSession, tables_dir: str, kind: str | None) -> DataFrame:
    """Payloads of one format (the filter reaches the Parquet scan), spread
    over the cluster's cores for parsing."""
    df = read_table(spark, tables_dir, "fetches", PAYLOAD_COLUMNS)
    if kind is not None:
        df = df.filter(F.col("format") == kind)
    return spread(df, "payload_id")


def _write(df: DataFrame | None, path: str | None) -> None:
    if path and df is not None:
        df.write.mode("errorifexists").parquet(path)


def _utc_time(df: DataFrame, text_col, out: str) -> DataFrame:
    """Parse ``text_col`` as a UTC time (an offset in the text wins) into
    ``out`` (timestamp, whole seconds)."""
    staged = df.withColumns({"__t": text_col, "__z": F.lit("UTC")})
    return (with_parsed_time(staged, "__t", "__z", "__s")
            .withColumn(out, F.timestamp_seconds("__s")).drop("__t", "__z", "__s"))


# ------------------------------------------------------------ archive scan

def scan_payload_archive(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Each payload's kind, size, usability and decoded text; unusable
    payloads are written to ``rejects_dir`` with a reason when given."""
    scanned = scan_payloads(fetches_of(spark, tables_dir, None))
    if rejects_dir:
        scanned.filter(~F.col("ok")).select("payload_id", "source_id", "reason").write.mode(
            "errorifexists").parquet(rejects_dir)
    return scanned.select("payload_id", "source_id", "crawl_id", "fetched_at", "kind", "n_bytes", "ok", "text")


# ------------------------------------------------------------ flat JSON

def json_readings(spark: SparkSession, tables_dir: str):
    """(readings, rejects) of flat JSON occupancy payloads (``data.lots``)."""
    bodies = parse_body(fetches_of(spark, tables_dir, "json"))
    rows, rejects = records_at(bodies, "$.data.lots")
    it = F.col("item")
    rows = rows.select(
        "payload_id", "source_id", F.col("pos").cast("int").alias("pos"),
        vget(it, "$.id").alias("id"), vint(it, "$.free").alias("num_free"),
        vget(it, "$.total", "int").alias("capacity"),
        normalize_status(vget(it, "$.state")).alias("status"),
        vget(it, "$.time").alias("__time"))
    rows = _utc_time(rows, F.col("__time"), "lot_timestamp").drop("__time")
    rows = rows.withColumn("num_occupied", F.try_subtract("capacity", "num_free"))
    return rows.select("payload_id", "source_id", "pos", "id", "num_free", "num_occupied", "capacity",
                       "status", "lot_timestamp"), rejects


def import_json_readings(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Readings from flat JSON occupancy payloads, one per listed lot;
    payloads without a ``data.lots`` array are rejected whole."""
    rows, rejects = json_readings(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows


# ------------------------------------------------------------ GeoJSON

def geojson_lots(spark: SparkSession, tables_dir: str):
    """(rows, rejects) of GeoJSON payloads: one row per Point or geometry-less
    feature; payloads and non-point features are rejected with a reason."""
    bodies = parse_body(fetches_of(spark, tables_dir, "geojson"), strip_comments=True)
    is_object = F.coalesce(F.schema_of_variant(F.col("body")).startswith("OBJECT"), F.lit(False))
    bodies = bodies.withColumn("body", F.when(is_object, F.col("body")))
    rows, rejects = records_at(bodies, "$.features", "feature")
    f = F.col("feature")
    gtype = vget(f, "$.geometry.type")
    has_geometry = vget(f, "$.geometry", "variant").isNotNull() & ~F.is_variant_null(
        F.coalesce(vget(f, "$.geometry", "variant"), F.parse_json(F.lit("null"))))
    point = has_geometry & (gtype == "Point")
    state = vget(f, "$.properties.state")
    rows = rows.select(
        "payload_id", "source_id", F.col("pos").cast("int").alias("pos"),
        vget(f, "$.properties.id").alias("id"), vget(f, "$.properties.name").alias("name"),
        vget(f, "$.properties.address").alias("address"),
        vget(f, "$.properties.total", "int").alias("capacity"),
        vget(f, "$.properties.free", "int").alias("num_free"),
        F.when(state == "1", "open").when(state == "0", "closed").otherwise("unknown").alias("status"),
        F.when(point, vget(f, "$.geometry.coordinates[1]", "double")).alias("latitude"),
        F.when(point, vget(f, "$.geometry.coordinates[0]", "double")).alias("longitude"),
        (has_geometry & ~point).alias("__bad_geometry"))
    bad_features = rows.filter("__bad_geometry").select(
        "payload_id", "source_id", F.lit("geometry_not_point").alias("reason"), "pos")
    rows = rows.filter(~F.col("__bad_geometry")).drop("__bad_geometry").withColumn(
        "num_occupied", F.try_subtract("capacity", "num_free"))
    rejects = rejects.withColumn("pos", F.lit(None).cast("int")).unionByName(bad_features)
    return rows.select("payload_id", "source_id", "pos", "id", "name", "address", "capacity", "num_free",
                       "num_occupied", "status", "latitude", "longitude"), rejects


def import_geojson_readings(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Lots with positions and readings from GeoJSON payloads; comment lines
    are skipped and non-point geometry is rejected per feature."""
    rows, rejects = geojson_lots(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows


# ------------------------------------------------------------ keyed JSON

def keyed_sites(spark: SparkSession, tables_dir: str):
    """(sites, realtime, rejects) of keyed JSON inventories ``{id: record}``."""
    bodies = parse_body(fetches_of(spark, tables_dir, "json"))
    rows, _unused = keyed_records(bodies, "objekt", "rec")
    r = F.col("rec")
    typ = vget(r, "$.objekt.typ")
    sites = rows.select(
        "payload_id", "source_id", F.col("key").alias("uid"),
        F.trim(vget(r, "$.objekt.name")).alias("name"),
        map_values(typ, vocab.KEYED_JSON_SITE_TYPES).alias("type"),
        typ.alias("__typ"),
        vget(r, "$.stellplaetze", "int").alias("capacity"),
        rounded_decimal(vget(r, "$.position.lat", "decimal(38,18)")).alias("lat"),
        rounded_decimal(vget(r, "$.position.lon", "decimal(38,18)")).alias("lon"),
        vget(r, "$.dynamisch.kurzparker_frei", "int").alias("realtime_free_capacity"),
        vget(r, "$.dynamisch.zeit").alias("__zeit"))
    sites = _utc_time(sites, F.col("__zeit"), "realtime_data_updated_at").drop("__zeit")
    rejects = sites.filter(F.col("type").isNull()).select(
        "payload_id", "source_id", "uid", F.lit("type").alias("field"),
        F.concat(F.lit("unmapped type: "), F.coalesce(F.col("__typ"), F.lit("null"))).alias("reason"))
    sites = sites.drop("__typ")
    realtime = sites.select("payload_id", "source_id", "uid", "realtime_free_capacity",
                            "realtime_data_updated_at")
    return sites, realtime, rejects


def import_keyed_json_sites(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Static sites and their realtime counts from keyed JSON inventories.
    With ``out_dir`` sites, realtime records and rejected sites (unmapped
    type) are written as separate tables."""
    sites, realtime, rejects = keyed_sites(spark, tables_dir)
    if out_dir:
        valid = sites.filter(F.col("type").isNotNull())
        _write(valid.drop("realtime_free_capacity", "realtime_data_updated_at"), f"{out_dir}/sites")
        _write(realtime.join(valid.select("payload_id", "uid"), ["payload_id", "uid"], "left_semi"),
               f"{out_dir}/realtime")
        _write(rejects, f"{out_dir}/rejects")
    return sites


# ------------------------------------------------------------ paged JSON

def paged_readings(spark: SparkSession, tables_dir: str):
    """(rows, failed fetches, incomplete fetches) of paged JSON responses.

    Pages of one crawl form one fetch; items are ordered by page offset plus
    index.  Per-fetch facts use a window over ``crawl_id``, which holds one
    fetch's pages only.
    """
    bodies = parse_body(fetches_of(spark, tables_dir, "json"))
    paged = bodies.filter(
        vget(F.col("body"), "$.totalCount", "variant").isNotNull()
        & vget(F.col("body"), "$.offset", "variant").isNotNull()
        & vget(F.col("body"), "$.items", "array<variant>").isNotNull())
    paged = paged.withColumns({"__total": vget(F.col("body"), "$.totalCount", "int"),
                               "__offset": vget(F.col("body"), "$.offset", "int")})
    rows, _ = records_at(paged, "$.items")
    it = F.col("item")
    text = vget(it, "$.allocation.text")
    valid = F.coalesce(vget(it, "$.allocation.valid", "boolean"), F.lit(False))
    band = map_values(text, vocab.AVAILABILITY_BANDS)
    no_text = text.isNull() | (text == "")
    rows = rows.select(
        "crawl_id", "source_id", F.try_add("__offset", "pos").cast("int").alias("pos"),
        vget(it, "$.id").alias("id"), vget(it, "$.capacity", "int").alias("capacity"),
        F.when(valid & no_text, "error").when(valid, "open").otherwise("nodata").alias("status"),
        F.when(no_text, F.lit(None)).otherwise(band).cast("int").alias("num_free"),
        F.when(~no_text & band.isNull(), text).alias("__unmapped"),
        "__total")
    w = Window.partitionBy("crawl_id")
    rows = rows.withColumns({
        "__n": F.count(F.lit(1)).over(w),
        "__expected": F.max("__total").over(w),
        "__bad_band": F.first("__unmapped", ignorenulls=True).over(w),
    })
    rows = rows.withColumn("complete", F.coalesce(F.col("__n") == F.col("__expected"), F.lit(False)))
    failed = (rows.filter(F.col("__bad_band").isNotNull())
              .groupBy("crawl_id", "source_id").agg(F.first("__bad_band").alias("unmapped_band")))
    incomplete = (rows.filter(~F.col("complete"))
                  .groupBy("crawl_id", "source_id")
                  .agg(F.first("__n").alias("n_items"), F.first("__expected").alias("total_count")))
    out = rows.filter(F.col("__bad_band").isNull()).select(
        "crawl_id", "source_id", "pos", "id", "capacity", "status", "num_free", "complete")
    return out, failed, incomplete


def import_paged_json_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paged JSON responses reassembled per fetch, availability bands turned
    into free counts; fetches with an unknown band are left out.  With
    ``out_dir`` failed and incomplete fetches are recorded."""
    rows, failed, incomplete = paged_readings(spark, tables_dir)
    if out_dir:
        _write(failed, f"{out_dir}/failed_fetches")
        _write(incomplete, f"{out_dir}/incomplete_fetches")
    return rows


# ------------------------------------------------------------ DATEX II

def datex_status(spark: SparkSession, tables_dir: str):
    """(readings, rejects) of DATEX II status publications."""
    from feedforge.sources.xml_feeds import DATEX_STATUS_SCHEMA, datex_status_elements, elements, parse_xml

    docs, rejects = parse_xml(fetches_of(spark, tables_dir, "xml"), DATEX_STATUS_SCHEMA)
    rows = elements(docs, datex_status_elements(F.col("doc.payloadPublication")))
    el = F.col("el")
    raw_status = F.lower(F.trim(F.get(el["parkingFacilityStatus"], 0)))
    rows = rows.select(
        "payload_id", "source_id", "pos", el["parkingFacilityReference"]["_id"].alias("id"),
        F.col("el.totalNumberOfVacantParkingSpaces").alias("__free"),
        F.col("el.totalNumberOfOccupiedParkingSpaces").alias("__occ"),
        F.col("el.parkingFacilityStatusTime").alias("__time"),
        F.when(raw_status.isin("open", "closed", "nodata"), raw_status).otherwise("unknown").alias("status"))
    from feedforge.functions.numbers import parse_int
    rows = rows.withColumns({"num_free": parse_int(F.col("__free")), "num_occupied": parse_int(F.col("__occ"))})
    rows = _utc_time(rows, F.col("__time"), "lot_timestamp")
    return rows.select("payload_id", "source_id", "pos", "id", "num_free", "num_occupied", "lot_timestamp",
                       "status"), rejects


def import_datex_status(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Readings from DATEX II parking status publications, one per facility
    status element; malformed documents are rejected whole."""
    rows, rejects = datex_status(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows


# ------------------------------------------------------------ RSS

def rss_items(spark: SparkSession, tables_dir: str):
    """(items, rejects): one row per RSS item with its 0-based ``pos``."""
    from feedforge.sources.xml_feeds import RSS_SCHEMA, elements, parse_xml

    docs, rejects = parse_xml(fetches_of(spark, tables_dir, "rss"), RSS_SCHEMA)
    items = elements(docs, F.col("doc.channel.item"), "item").drop("doc", "content")
    return items, rejects


_SLASHED = r"^(.*?)\s*/\s*(.*)$"


def rss_readings(spark: SparkSession, tables_dir: str):
    from feedforge.functions.text import legacy_id, utrim

    items, rejects = rss_items(spark, tables_dir)
    title = F.col("item.title")
    desc = F.col("item.description")
    name = utrim(F.substring_index(title, " / ", 1))
    word = F.lower(utrim(F.regexp_extract(desc, _SLASHED, 1)))
    value = utrim(F.regexp_extract(desc, _SLASHED, 2))
    rows = items.select(
        "payload_id", "source_id", "pos", name.alias("name"),
        F.when(word.isin("open", "closed", "nodata"), word).otherwise("unknown").alias("status"),
        F.when(value.rlike(r"^\d+$"), value.try_cast("int")).alias("num_free"),
        F.col("item.pubDate").alias("__date"))
    rows = rows.withColumn("id", legacy_id(F.col("source_id"), F.col("name")))
    rows = _utc_time(rows, utrim(F.col("__date")), "lot_timestamp")
    return rows.select("payload_id", "source_id", "pos", "id", "name", "status", "num_free",
                       "lot_timestamp"), rejects


def import_rss_readings(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Readings from RSS occupancy feeds keyed by the historical lot ID built
    from each item's title; malformed documents are rejected whole."""
    rows, rejects = rss_readings(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows


def extract_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each RSS item's ``WORD / VALUE`` description into a word and a
    free count (null unless the value is digits)."""
    from feedforge.functions.text import utrim

    items, _ = rss_items(spark, tables_dir)
    desc = F.col("item.description")
    shaped = desc.rlike(r"^[\s\S]*?/[\s\S]*$")
    word = F.when(shaped, utrim(F.regexp_extract(desc, r"^([\s\S]*?)\s*/", 1)))
    value = F.when(shaped, utrim(F.regexp_extract(desc, r"/\s*([\s\S]*)$", 1)))
    return items.select("payload_id", "pos", word.alias("word"),
                        F.when(value.rlike(r"^\d+$"), value.try_cast("int")).alias("free"))


# ------------------------------------------------------------ CSV

CSV_HEADERS = ("id", "name", "kategorie", "y-koord", "x-koord", "strasse", "stellplaetze", "frei")

# Category words of semicolon CSV inventories and the lot type each gives.
CSV_LOT_TYPES = {"Parkhaus": "garage"}


def csv_sites(spark: SparkSession, tables_dir: str):
    from feedforge.functions.numbers import parse_decimal, parse_int
    from feedforge.sources.csv_feeds import read_csv_mapped

    rows, rejects = read_csv_mapped(fetches_of(spark, tables_dir, "csv"), CSV_HEADERS, ";")
    out = rows.select(
        "payload_id", "source_id", "pos", "id", "name",
        map_values(F.trim(F.col("kategorie")), CSV_LOT_TYPES).alias("type"),
        parse_decimal(F.col("y_koord")).alias("latitude"),
        parse_decimal(F.col("x_koord")).alias("longitude"),
        F.regexp_replace(F.col("strasse"), r"\r?\n", ", ").alias("address"),
        parse_int(F.col("stellplaetze")).alias("capacity"),
        parse_int(F.col("frei")).alias("num_free"))
    return out, rejects


def import_csv_sites(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed lot rows from semicolon CSV inventories with columns in any
    order; payloads missing a required header are rejected naming it."""
    rows, rejects = csv_sites(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows


# ------------------------------------------------------------ HTML

def extract_html_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table row of archived pages with cell texts, header flag, row
    class and first link."""
    from feedforge.sources.html import html_table_rows

    return html_table_rows(fetches_of(spark, tables_dir, "html")).drop("links")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text lines of each page, the line count and the page's
    ``Stand:`` time text."""
    from feedforge.sources.html import html_page_text

    pages = html_page_text(fetches_of(spark, tables_dir, "html"))
    lines = F.split(F.col("text"), "\n")
    stand_line = F.get(F.filter(lines, lambda s: s.startswith("Stand:")), 0)
    return pages.select(
        "payload_id", "source_id", "text",
        F.when(F.col("text") == "", F.lit(0)).otherwise(F.size(lines)).cast("int").alias("n_lines"),
        F.regexp_replace(F.substring(stand_line, 7, 1 << 30), r"(?U)^\s+|\s+$", "").alias("stand"))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct absolute links of each archived page, resolved against the
    page's URL (http upgraded to https), with how many anchors give each."""
    from feedforge.sources.html import html_links

    anchors = html_links(fetches_of(spark, tables_dir, "html"))
    return anchors.groupBy("payload_id", "source_id", "link").agg(F.count(F.lit(1)).cast("int").alias("n"))


# ------------------------------------------------------------ workbooks

WORKBOOK_HEADERS = ("Identifikator", "Name", "Art der Anlage", "Breitengrad", "Längengrad", "Adresse",
                    "Anzahl Stellplätze", "Gebührenpflichtig")


def workbook_column(header: str) -> str:
    """Column name for a workbook header: lower-case ASCII with umlauts spelled out."""
    import re

    low = header.lower()
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        low = low.replace(a, b)
    return re.sub(r"[^0-9a-z]+", "_", low).strip("_")


def workbook_records(payloads: DataFrame, headers) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of workbooks: one row per sheet row after the header with its ``cells``,
    columns found by exact header name; unreadable workbooks and missing headers are rejected."""
    from feedforge.sources.xlsx import workbook_rows

    raw = workbook_rows(payloads)
    missing = F.array_compact(F.array(*[
        F.when(F.coalesce(F.array_position("header", h), F.lit(0)) == 0, F.lit(h)) for h in headers]))
    raw = raw.withColumn("__missing", missing)
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.size("__missing") > 0, F.concat(F.lit("missing header: "), F.array_join("__missing", ", "))))
    rejects = (raw.filter(reason.isNotNull()).select("payload_id", "source_id", reason.alias("reason"))
               .dropDuplicates(["payload_id"]))
    cols = [F.get(F.col("cells"), (F.array_position("header", h) - 1).cast("int")).alias(workbook_column(h))
            for h in headers]
    rows = raw.filter(reason.isNull() & F.col("row_num").isNotNull())
    return rows.select("payload_id", "source_id", "row_num", "cells", *cols), rejects


def xlsx_rows(spark: SparkSession, tables_dir: str, headers=WORKBOOK_HEADERS):
    """(rows, rejects) of fetched workbooks, without rows whose first cell is empty."""
    rows, rejects = workbook_records(fetches_of(spark, tables_dir, "xlsx"), headers)
    return rows.filter(F.get("cells", 0).isNotNull()).drop("cells"), rejects


def read_xlsx_mapped(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Many fetched workbooks as one table of text cells, columns found by
    header name; unreadable workbooks and missing headers are rejected."""
    rows, rejects = xlsx_rows(spark, tables_dir)
    _write(rejects, rejects_dir)
    return rows
