"""Import jobs over the documents of register-style feeds (``feed_documents``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.geo import extract_coordinates, utm_to_wgs84
from feedforge.functions.numbers import parse_decimal, parse_int
from feedforge.functions.text import map_values, slug_id, utrim
from feedforge.operators.cleaning import complete_counts
from feedforge.operators.nearby import valid_position
from feedforge.plans.feeds import _utc_time, _write, workbook_column, workbook_records
from feedforge.sources.csv_feeds import column_name, read_csv_mapped
from feedforge.sources.json_feeds import parse_body, records_at, vget
from feedforge.sources.payloads import PAYLOAD_COLUMNS, utf8_text
from feedforge.sources.tables import read_table, spread
from feedforge.sources.xml_elements import value_of, values_of, xml_elements


def documents_of(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """Documents of the given formats, spread over the cluster's cores for parsing."""
    documents = read_table(spark, tables_dir, "feed_documents", PAYLOAD_COLUMNS)
    return spread(documents.filter(F.col("format").isin(*kinds)), "payload_id")


# ------------------------------------------------------------ DATEX II

STATIC_ELEMENTS = ("parkingFacility", "parkingRecord")
LIVE_ELEMENTS = ("parkingFacilityStatus", "parkingRecordStatus")
# Persons for whom spaces are assigned, and the capacity column of each.
ASSIGNED = {"disabled": "capacity_disabled", "families": "capacity_family", "women": "capacity_woman"}


def _assigned(person: str) -> Column:
    """Spaces assigned to a kind of person; the last entry counts.  A number follows its description."""
    kind, count = "personTypeForWhichSpacesAssigned", "numberOfAssignedParkingSpaces"
    entries = F.filter("values", lambda v: F.endswith(v["path"], F.lit(kind)) | F.endswith(v["path"], F.lit(count)))
    counts = F.filter(F.transform(entries, lambda v, i: F.when(
        F.endswith(v["path"], F.lit(count)) & F.endswith(F.get(entries, i - 1)["path"], F.lit(kind))
        & (F.get(entries, i - 1)["value"] == person), parse_int(v["value"]))), lambda n: n.isNotNull())
    return F.get(counts, F.size(counts) - 1)


def datex_elements(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements, malformed) of DATEX II documents in both vocabularies, facilities and records.

    Each row is a ``static`` or ``live`` element (``part``) of the lot ``uid``.  Static ones have
    ``name``, ``capacity``, WGS84 ``lat`` and ``lon`` and assigned spaces; live ones ``status`` and
    ``num_free``; ``at`` is their time.  ``reason`` says why a static element is unusable.
    """
    rows, malformed = xml_elements(documents, STATIC_ELEMENTS + LIVE_ELEMENTS, time="publicationTime")
    static = F.col("name").isin(*STATIC_ELEMENTS)
    # Status words stand in elements of the same name, which refer to no lot.
    reference = value_of("parkingFacilityReference@id", "parkingRecordReference@id")
    rows = rows.filter(static | reference.isNotNull())
    stated = value_of("totalParkingCapacity", "parkingNumberOfSpaces")
    north, east = (parse_decimal(value_of(f"locationForDisplay/{part}")) for part in ("latitude", "longitude"))
    projected = utm_to_wgs84(east, north)
    plain = [parse_decimal(value_of(f"pointCoordinates/{part}")) for part in ("latitude", "longitude")]
    states = F.transform(values_of("parkingFacilityStatus", "parkingSiteOpeningStatus"), lambda s: F.lower(s))
    rows = rows.select(
        "payload_id", "source_id", "pos", F.when(static, "static").otherwise("live").alias("part"),
        F.when(static, F.get(F.filter("values", lambda v: v["path"] == "@id"), 0)["value"]).otherwise(reference).alias("uid"),
        value_of("parkingFacilityName/values/value", "parkingName/values/value", "parkingFacilityName", "parkingName").alias("name"),
        parse_int(stated).alias("capacity"), stated.alias("__stated"),
        *[F.coalesce(a, b).alias(name) for a, b, name in zip(plain, projected, ("lat", "lon"))],
        *[_assigned(person).alias(column) for person, column in ASSIGNED.items()],
        F.when(F.array_contains(states, "open"), "open").when(F.array_contains(states, "closed"), "closed").otherwise("nodata").alias("status"),
        F.coalesce(parse_int(value_of("totalNumberOfVacantParkingSpaces")),
                   F.try_subtract(parse_int(value_of("parkingNumberOfSpacesOverride")),
                                  parse_int(value_of("parkingNumberOfOccupiedSpaces")))).alias("num_free"),
        F.coalesce(value_of("parkingFacilityRecordVersionTime", "parkingRecordVersionTime", "parkingFacilityStatusTime",
                            "parkingStatusOriginTime"), "time").alias("__time"))
    reason = F.when(F.col("part") == "static", F.when(F.col("uid").isNull(), "missing_id").when(
        F.col("__stated").isNotNull() & F.col("capacity").isNull(), F.concat(F.lit("capacity is no whole number: "), "__stated")))
    rows = _utc_time(rows, F.col("__time"), "at").withColumn("reason", reason)
    return rows.drop("__time", "__stated"), malformed


SITE_COLUMNS = ("payload_id", "name", "capacity", "lat", "lon", *ASSIGNED.values(), "at")


def build_datex_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current register of lots from DATEX II documents: each lot's newest static record
    with its newest live status.

    The latest time counts, then the greatest payload ID, then the last place in the document;
    both parts come out of one pass.  With ``out_dir`` the static sites with their assigned
    spaces, and all rejected documents and elements with their reason, are written to new
    folders below it.
    """
    elements, malformed = datex_elements(documents_of(spark, tables_dir, "xml"))
    order = F.struct("at", "payload_id", "pos")
    newest = lambda part, *values: F.max_by(F.struct(*values), F.when((F.col("part") == part) & F.col("reason").isNull(), order)).alias(part)
    lots = (elements.groupBy("source_id", "uid").agg(newest("static", *SITE_COLUMNS), newest("live", "status", "num_free", "at"))
            .filter("static IS NOT NULL"))
    if out_dir:
        _write(lots.select("source_id", "uid", "static.*"), f"{out_dir}/sites")
        refused = elements.filter("reason IS NOT NULL").select("payload_id", "source_id", "pos", "uid", "reason")
        _write(refused.unionByName(malformed, allowMissingColumns=True), f"{out_dir}/rejects")
    return lots.select("source_id", "uid", *[f"static.{c}" for c in ("name", "capacity", "lat", "lon")],
                       "live.status", "live.num_free", F.col("live.at").alias("status_at"))


def import_datex_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Static sites from all DATEX II documents, one per accepted element."""
    elements, _ = datex_elements(documents_of(spark, tables_dir, "xml"))
    return elements.filter("part = 'static' AND reason IS NULL").select("source_id", "uid", "pos", *SITE_COLUMNS)


# ------------------------------------------------------------ nested JSON inventories

# Type names of station inventories and the site type each gives.
STATION_TYPES = {"Parkplatz": "ON_STREET", "Straße": "ON_STREET", "Parkhaus": "CAR_PARK", "Parkdeck": "CAR_PARK",
                 "Tiefgarage": "UNDERGROUND"}


def station_sites(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sites, rejects) of nested station inventories, objects with an ``_embedded`` array.

    Names are chosen by context and capacities by kind, of which the last entry counts.
    Elements are rejected singly, with their ID and the first part that is missing or wrong.
    """
    rows, refused = records_at(parse_body(documents), "$._embedded")
    item = F.col("item")
    entries = lambda path: F.coalesce(vget(item, path, "array<variant>"), F.array())
    name = F.get(F.filter(entries("$.name"), lambda n: vget(n, "$.context") == "NAME"), 0)
    whole = lambda value, path: F.when(vget(value, path).rlike("^[0-9]+$"), vget(value, path).try_cast("int"))

    def capacity(kind: str) -> Column:
        found = F.filter(entries("$.capacity"), lambda c: vget(c, "$.type") == kind)
        return whole(F.get(found, F.size(found) - 1), "$.total")

    parts = {"street": vget(item, "$.address.streetAndNumber"), "zip": vget(item, "$.address.zip"), "city": vget(item, "$.address.city")}
    rows = rows.select(
        "payload_id", "source_id", F.col("pos").cast("int").alias("pos"), vget(item, "$.id").alias("uid"),
        vget(name, "$.name").alias("name"), map_values(vget(item, "$.type.name"), STATION_TYPES).alias("type"),
        F.concat(parts["street"], F.lit(", "), parts["zip"], F.lit(" "), parts["city"]).alias("address"),
        vget(item, "$.address.location.latitude", "double").alias("lat"), vget(item, "$.address.location.longitude", "double").alias("lon"),
        capacity("PARKING").alias("capacity"), capacity("HANDICAPPED_PARKING").alias("capacity_disabled"),
        F.when(vget(item, "$.access.openingHours.is24h", "boolean"), "24/7").alias("opening_hours"),
        F.exists(entries("$.capacity"), lambda c: whole(c, "$.total").isNull()).alias("__bad_total"))
    reason = (F.when(F.coalesce(~F.col("uid").rlike("^-?[0-9]+$"), F.lit(True)), "id is no whole number")
              .when(F.col("name").isNull(), "no name in context NAME").when(F.col("type").isNull(), "unmapped type")
              .when(F.col("address").isNull(), "incomplete address").when(F.col("lat").isNull() | F.col("lon").isNull(), "no position")
              .when(F.col("__bad_total"), "a total is no whole number"))
    rows = rows.withColumn("reason", reason).drop("__bad_total")
    rejects = rows.filter("reason IS NOT NULL").select("payload_id", "source_id", "pos", "uid", "reason")
    return rows.filter("reason IS NULL").drop("reason"), rejects.unionByName(refused, allowMissingColumns=True)


def import_station_inventories(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Static sites from nested JSON station inventories; rejected documents and elements are
    written to ``rejects_dir`` with ID and reason when given."""
    sites, rejects = station_sites(documents_of(spark, tables_dir, "json"))
    _write(rejects, rejects_dir)
    return sites


# ------------------------------------------------------------ registers sent as files

# Headers of ID, name, type, capacity and position in comma-separated files and in workbooks.
FILE_HEADERS = ("id", "ort", "type", "Kapazität", "GEOM")
UTM_HEADERS = ("AnlagenNr", "AnlageNamen", "Art_der_Anlage", "Anzahl_Stellplätze_gesamt", "POINT_X", "POINT_Y")
# Type words of both and the site type each gives.
FILE_TYPES = {"parkhaus": "CAR_PARK", "tiefgarage": "UNDERGROUND", "parkfläche": "OFF_STREET_PARKING_GROUND", "p+r": "OTHER"}
UTM_TYPES = {"Parkhaus": "CAR_PARK", "Tiefgarage": "UNDERGROUND", "Parkplatz": "OFF_STREET_PARKING_GROUND", "Am Straßenrand": "ON_STREET"}
REGISTER_COLUMNS = ("uid", "name", "type", "capacity", "lat", "lon")


def _file_records(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of comma-separated files with WKT points."""
    readable = utf8_text(F.col("content")).isNotNull()
    rows, rejects = read_csv_mapped(documents.filter(readable), FILE_HEADERS, ",")
    refused = documents.filter(~readable).select("payload_id", "source_id", F.lit("not valid UTF-8").alias("reason"))
    uid, name, kind, capacity, place = (F.col(column_name(h)) for h in FILE_HEADERS)
    lat, lon = extract_coordinates(place)
    kind = map_values(kind, FILE_TYPES)
    fault = F.when(F.col("cut_off"), "record is cut off").when(kind.isNull(), "unmapped type")
    return rows.select("payload_id", "source_id", "pos", uid.alias("uid"), name.alias("name"), kind.alias("type"),
                       capacity.alias("stated"), lat.alias("lat"), lon.alias("lon"), fault.alias("fault")), rejects.unionByName(refused)


def _utm_records(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of workbooks with positions in UTM zone 32 north; empty sheet rows are no records."""
    rows, rejects = workbook_records(documents, UTM_HEADERS)
    rows = rows.filter(F.exists("cells", lambda c: c.isNotNull()))
    uid, name, kind, capacity, east, north = (F.col(workbook_column(h)) for h in UTM_HEADERS)
    east, north = parse_decimal(east), parse_decimal(north)
    # Beyond these the projection would lead back to some other place on earth.
    on_grid = east.between(0, 1_000_000) & north.between(0, 10_000_000) & ~((east == 0) & (north == 0))
    lat, lon = (F.when(on_grid, degrees) for degrees in utm_to_wgs84(east, north))
    pos = F.row_number().over(Window.partitionBy("payload_id").orderBy("row_num")) - 1
    return rows.select("payload_id", "source_id", pos.alias("pos"), uid.alias("uid"), name.alias("name"), map_values(kind, UTM_TYPES).alias("type"),
                       capacity.alias("stated"), lat.alias("lat"), lon.alias("lon"), F.lit(None).cast("string").alias("fault")), rejects


def register_file_sites(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(sites, rejects) of registers sent as comma-separated files or as workbooks.

    Documents that can't be read or lack a header are rejected whole, records singly with their
    ID and first fault.
    """
    (files, refused), (sheets, unread) = (
        read(documents_of(spark, tables_dir, kind)) for read, kind in ((_file_records, "csv"), (_utm_records, "xlsx")))
    stated = utrim(F.col("stated"))
    rows = files.unionByName(sheets).withColumn("capacity", parse_int(F.col("stated")))
    unknown = stated.isNull() | stated.isin("", "-")
    reason = (F.when(F.col("fault") == "record is cut off", F.col("fault"))
              .when(F.coalesce(F.col("uid") == "", F.lit(True)), "missing ID").when(F.coalesce(F.col("name") == "", F.lit(True)), "missing name")
              .when(F.col("fault").isNotNull(), F.col("fault"))
              .when(~unknown & ~F.coalesce(F.col("capacity") >= 0, F.lit(False)), F.concat(F.lit("capacity is no whole number: "), "stated"))
              .when(~valid_position(F.col("lat"), F.col("lon")), "no valid position"))
    rows = rows.withColumn("reason", reason)
    rejects = rows.filter("reason IS NOT NULL").select("payload_id", "source_id", "pos", "uid", "reason")
    return (rows.filter("reason IS NULL").select("payload_id", "source_id", "pos", *REGISTER_COLUMNS),
            rejects.unionByName(refused.unionByName(unread), allowMissingColumns=True))


def import_register_files(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Static sites with WGS84 positions from the registers that cities send as files; rejected
    documents and records are written to ``rejects_dir`` with their reason when given."""
    sites, rejects = register_file_sites(spark, tables_dir)
    _write(rejects, rejects_dir)
    return sites


# ------------------------------------------------------------ WFS/GML registers and flat garage lists

def _projected() -> tuple[Column, Column]:
    """WGS84 position of an element's ``pos``, easting and northing in UTM zone 32."""
    parts = F.split(value_of("pos"), r"\s+")
    return utm_to_wgs84(F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double"))


def _entrance() -> Column:
    """The entrance, else street and house number, without leading spaces and commas."""
    return F.regexp_replace(F.coalesce(value_of("einfahrt"), F.concat_ws(" ", value_of("strasse"), value_of("hausnr"))), "^[ ,]+", "")


def import_xml_readings(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Readings with lot details from WFS registers and from flat garage lists, whose current
    count is that of occupied spaces.  Malformed documents are rejected."""
    rows, rejects = xml_elements(documents_of(spark, tables_dir, "xml"), ("featureMember", "parkhaus"), time="zeitstempel")
    _write(rejects, rejects_dir)
    member = F.col("name") == "featureMember"
    word, (lat, lon) = F.lower(value_of("status")), _projected()
    free = parse_int(value_of("frei"))
    address = _entrance()
    rows = rows.filter(member | (F.col("root") != "FeatureCollection")).select(
        "payload_id", "source_id", "pos", slug_id(F.col("source_id"), value_of("name")).alias("id"), value_of("name").alias("name"),
        F.when(member & free.isNull(), "nodata").when(word.isin("frei", "besetzt", "offen"), "open").when(word == "störung", "error")
        .when(member | (word == "geschlossen"), "closed").otherwise("unknown").alias("status"),
        free.alias("num_free"), parse_int(value_of("aktuell")).alias("num_occupied"),
        parse_int(value_of("stellplaetze_gesamt", "gesamt")).alias("capacity"), F.when(address != "", address).alias("address"),
        lat.alias("latitude"), lon.alias("longitude"), F.coalesce(value_of("received"), "time").alias("__time"))
    # Times are written as "11.03.2024, 21:54" or "19.04.2024 20:14:53".
    stated = F.regexp_replace(F.replace("__time", F.lit(","), F.lit("")), r"^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d:\d\d)$", "$3-$2-$1T$4")
    rows = _utc_time(rows, stated, "lot_timestamp").drop("__time")
    return complete_counts(rows.filter("name IS NOT NULL"))


def track_lot_history(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Each lot's details over time from archived WFS registers, a row for each version.

    A new version begins when name, capacity, live coverage or position change.  Documents that
    don't list a lot change nothing; of a lot listed twice in one the last entry counts.
    """
    rows, rejects = xml_elements(documents_of(spark, tables_dir, "xml"), ("featureMember",))
    _write(rejects, rejects_dir)
    lat, lon = _projected()
    live = ~F.coalesce(value_of("situation") == "keine Auslastungsdaten", F.lit(False))
    listed = rows.filter("root = 'FeatureCollection'").select(
        "source_id", value_of("id").alias("uid"), "fetched_at", "payload_id", "pos", F.struct(
            value_of("name").alias("name"), parse_int(value_of("stellplaetze_gesamt")).alias("capacity"), live.alias("live"),
            value_of("pos").alias("place")).alias("details"), lat.alias("lat"), lon.alias("lon"), _entrance().alias("address"))
    values = ("details", "lat", "lon", "address")
    listed = (listed.groupBy("source_id", "uid", "fetched_at", "payload_id").agg(F.max_by(F.struct(*values), "pos").alias("r"))
              .select("source_id", "uid", "fetched_at", "payload_id", "r.*"))
    order = Window.partitionBy("source_id", "uid").orderBy("fetched_at", "payload_id")
    begins = ~F.col("details").eqNullSafe(F.lag("details").over(order))
    versions = listed.withColumn("begins", begins).withColumn("version", F.sum(F.col("begins").cast("int")).over(order).cast("int"))
    place = F.struct("fetched_at", "payload_id")
    versions = versions.groupBy("source_id", "uid", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by(F.struct(*values), place).alias("last"))
    following = F.lead("valid_from").over(Window.partitionBy("source_id", "uid").orderBy("version"))
    return versions.select("source_id", "uid", "version", "valid_from", following.alias("valid_to"), "last.details.name", "last.details.capacity",
                           "last.details.live", "last.lat", "last.lon", "last.address")
