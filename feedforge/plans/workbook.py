"""Jobs over hand-filled workbook rows (all cells text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.numbers import parse_int
from feedforge.functions.text import map_values, nullif_empty, utrim
from feedforge.operators.cleaning import (height_cm, opening_hours, sheet_boolean, sheet_duration,
                                          sheet_integer_id, sum_parsed)
from feedforge.operators.ordered import dedupe_ordered as keep_one
from feedforge.sources.tables import read_table, spread

SECTION_COLUMNS = ("capacity_disabled", "capacity_woman", "capacity_family", "capacity_charging")
COUNT_COLUMNS = ("capacity",) + SECTION_COLUMNS


def _rows(spark, tables_dir, cols):
    return read_table(spark, tables_dir, "sheet_rows", ["payload_id", "row_num", *cols])


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the numeric text columns as integers, null where not whole numbers."""
    rows = _rows(spark, tables_dir, COUNT_COLUMNS)
    return rows.select("payload_id", "row_num", *[parse_int(F.col(c)).alias(c) for c in COUNT_COLUMNS])


def _int_sql(c):
    # DuckDB's trim removes spaces only, so strip all white space at the ends explicitly.
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


COERCE_NUMBERS_SQL = ("SELECT payload_id, row_num, "
                      + ", ".join(f"{_int_sql(c)} AS {c}" for c in COUNT_COLUMNS)
                      + " FROM sheet_rows")


def coerce_sheet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type hand-filled fields: numeric IDs, yes/no words and durations;
    ``bad`` marks rows where a filled cell could not be read."""
    rows = _rows(spark, tables_dir, ["uid", "has_fee", "is_supervised", "open_24_7", "max_stay"])
    fee, fee_bad = sheet_boolean(F.col("has_fee"))
    sup, sup_bad = sheet_boolean(F.col("is_supervised"))
    allday, allday_bad = sheet_boolean(F.col("open_24_7"))
    stay, stay_bad = sheet_duration(F.col("max_stay"))
    return rows.select(
        "payload_id", "row_num", sheet_integer_id(F.col("uid")).alias("uid_num"),
        fee.alias("has_fee"), sup.alias("is_supervised"), allday.alias("open_24_7"),
        stay.alias("max_stay_s"), (fee_bad | sup_bad | allday_bad | stay_bad).alias("bad"))


def build_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the 24/7 flag and six schedule columns into an opening-hours string."""
    rows = _rows(spark, tables_dir, ["open_24_7", "mo_fr_start", "mo_fr_end", "sa_start", "sa_end",
                                     "su_start", "su_end"])
    return rows.select("payload_id", "row_num", opening_hours(F.col("open_24_7")).alias("opening_hours"))


def _hhmm_sql(c):
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{1,2}}:\\d{{2}}') "
            f"THEN lpad(split_part({t}, ':', 1), 2, '0') || ':' || split_part({t}, ':', 2) END")


BUILD_OPENING_HOURS_SQL = f"""
SELECT payload_id, row_num,
  CASE WHEN lower(trim(open_24_7)) IN ('ja', 'yes', 'wahr') THEN '24/7'
  ELSE concat_ws('; ',
    CASE WHEN {_hhmm_sql('mo_fr_start')} IS NOT NULL AND {_hhmm_sql('mo_fr_end')} IS NOT NULL
         THEN 'Mo-Fr ' || {_hhmm_sql('mo_fr_start')} || '-' || {_hhmm_sql('mo_fr_end')} END,
    CASE WHEN {_hhmm_sql('sa_start')} IS NOT NULL AND {_hhmm_sql('sa_end')} IS NOT NULL
         THEN 'Sa ' || {_hhmm_sql('sa_start')} || '-' || {_hhmm_sql('sa_end')} END,
    CASE WHEN {_hhmm_sql('su_start')} IS NOT NULL AND {_hhmm_sql('su_end')} IS NOT NULL
         THEN 'Su ' || {_hhmm_sql('su_start')} || '-' || {_hhmm_sql('su_end')} END)
  END AS opening_hours
FROM sheet_rows
"""


def site_type(col):
    return map_values(utrim(col), vocab.WORKBOOK_SITE_TYPES)


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map workbook type words to the site type vocabulary (exact, case kept)."""
    rows = _rows(spark, tables_dir, ["type_text"])
    return rows.select("payload_id", "row_num", utrim(F.col("type_text")).alias("type_text"),
                       site_type(F.col("type_text")).alias("type"))


_SITE_TYPE_SQL = """CASE trim(type_text) WHEN 'Parkplatz' THEN 'OFF_STREET_PARKING_GROUND'
  WHEN 'Parkhaus' THEN 'CAR_PARK' WHEN 'Tiefgarage' THEN 'UNDERGROUND'
  WHEN 'Am Straßenrand' THEN 'ON_STREET' END"""

RECODE_VALUES_SQL = f"SELECT payload_id, row_num, trim(type_text) AS type_text, {_SITE_TYPE_SQL} AS type FROM sheet_rows"


def sites_to_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project workbook sites to the loose lot model."""
    rows = _rows(spark, tables_dir, ["uid", "name", "type_text", "public_url", "address"])
    st = site_type(F.col("type_text"))
    return rows.select(
        "payload_id", "row_num", F.col("uid").alias("id"), "name", st.alias("site_type"),
        map_values(st, vocab.SITE_TO_LOT_TYPE, "unknown").alias("type"),
        nullif_empty(F.col("public_url")).alias("public_url"),
        nullif_empty(F.col("address")).alias("address"),
        F.lit(False).alias("has_live_capacity"))


SITES_TO_LOTS_SQL = f"""
SELECT payload_id, row_num, uid AS id, name, {_SITE_TYPE_SQL} AS site_type,
  CASE {_SITE_TYPE_SQL} WHEN 'ON_STREET' THEN 'street' WHEN 'OFF_STREET_PARKING_GROUND' THEN 'lot'
    WHEN 'UNDERGROUND' THEN 'underground' WHEN 'CAR_PARK' THEN 'garage' ELSE 'unknown' END AS type,
  nullif(public_url, '') AS public_url, nullif(address, '') AS address, false AS has_live_capacity
FROM sheet_rows
"""


def scale_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook heights in metres to whole centimetres."""
    rows = _rows(spark, tables_dir, ["max_height"])
    return rows.select("payload_id", "row_num", height_cm(F.col("max_height")).alias("max_height_cm"))


SCALE_UNITS_SQL = r"""
WITH t AS (SELECT payload_id, row_num,
  TRY_CAST(replace(regexp_replace(regexp_replace(max_height, '^\s+|\s+$', '', 'g'), '\s*[mM]$', ''), ',', '.') AS DECIMAL(20, 6)) AS m
  FROM sheet_rows)
SELECT payload_id, row_num, CASE WHEN m > 0 AND floor(m * 100) > 0 THEN CAST(floor(m * 100) AS INTEGER) END AS max_height_cm FROM t
"""


def sum_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the section capacities that parse; null when none does."""
    rows = _rows(spark, tables_dir, SECTION_COLUMNS)
    total, n = sum_parsed(SECTION_COLUMNS)
    return rows.select("payload_id", "row_num", total.alias("total"), n.alias("n_parsed"))


SUM_PARTIAL_COUNTS_SQL = (
    "WITH t AS (SELECT payload_id, row_num, "
    + ", ".join(f"{_int_sql(c).replace('AS INTEGER', 'AS BIGINT')} AS {c}" for c in SECTION_COLUMNS)
    + " FROM sheet_rows) SELECT payload_id, row_num, "
    + "CASE WHEN " + " OR ".join(f"{c} IS NOT NULL" for c in SECTION_COLUMNS) + " THEN "
    + " + ".join(f"coalesce({c}, 0)" for c in SECTION_COLUMNS) + " END AS total, CAST("
    + " + ".join(f"({c} IS NOT NULL)::INTEGER" for c in SECTION_COLUMNS) + " AS INTEGER) AS n_parsed FROM t")


def dedupe_ordered(spark: SparkSession, tables_dir: str, keep: str = "first") -> DataFrame:
    """One row per (payload, trimmed uid): the first in sheet order
    (``keep="last"`` takes the last)."""
    rows = _rows(spark, tables_dir, ["uid", "name", "capacity"]).withColumn("uid", F.trim(F.col("uid")))
    one = keep_one(rows, ["payload_id", "uid"], "row_num", keep)
    return one.select("payload_id", "uid", "row_num", "name", "capacity")


DEDUPE_ORDERED_SQL = """
SELECT payload_id, uid, row_num, name, capacity FROM (
  SELECT payload_id, trim(uid) AS uid, row_num, name, capacity,
         row_number() OVER (PARTITION BY payload_id, trim(uid) ORDER BY row_num) AS rk
  FROM sheet_rows) WHERE rk = 1
"""


# ------------------------------------------------------------ site conversion

SITE_COUNT_COLUMNS = ("capacity", "capacity_disabled", "capacity_woman", "capacity_family", "capacity_charging")


def _workbook_time(col):
    """ISO (with or without Z) or dd.MM.yyyy dates of hand-filled sheets, as UTC."""
    from feedforge.functions.text import utrim as _t

    t = _t(col)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"),
                 F.try_to_timestamp(F.regexp_replace(F.regexp_replace(t, "Z$", ""), r"\.\d+$", ""),
                                    F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    dotted = F.when(t.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
                    F.try_make_timestamp(F.regexp_extract(t, r"\.(\d{4})$", 1).cast("int"),
                                         F.regexp_extract(t, r"^\d{1,2}\.(\d{1,2})\.", 1).cast("int"),
                                         F.regexp_extract(t, r"^(\d{1,2})\.", 1).cast("int"),
                                         F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    # try_to_timestamp reads in the session zone; shift it to UTC explicitly.
    iso_utc = F.to_utc_timestamp(iso, F.current_timezone())
    return F.coalesce(iso_utc, dotted)


def workbook_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows typed as static sites (before validation).

    Cells follow the standard workbook, whose ``Breitengrad`` column holds
    longitudes and ``Längengrad`` latitudes; the columns are read that way.
    A row without an update date takes its workbook's latest date.
    """
    from pyspark.sql import Window

    from feedforge.functions.geo import rounded_decimal
    from feedforge.functions.numbers import parse_decimal
    from feedforge.functions.text import missing_token
    from feedforge.operators.cleaning import opening_hours

    # Typing the cells is CPU-heavy; the window below groups by workbook
    # anyway, so spreading a narrow scan by payload_id costs no extra shuffle.
    rows = spread(read_table(spark, tables_dir, "sheet_rows"), "payload_id")
    fee, fee_bad = sheet_boolean(F.col("has_fee"))
    sup, sup_bad = sheet_boolean(F.col("is_supervised"))
    stay, stay_bad = sheet_duration(F.col("max_stay"))
    uid_num = sheet_integer_id(F.col("uid"))
    updated = _workbook_time(F.col("updated_at"))
    sites = rows.select(
        "payload_id", "source_id", "row_num",
        F.coalesce(uid_num.cast("string"), missing_token(F.col("uid"))).alias("uid"),
        missing_token(F.col("name")).alias("name"),
        missing_token(F.col("operator_name")).alias("operator_name"),
        site_type(F.col("type_text")).alias("type"),
        missing_token(F.col("address")).alias("address"),
        missing_token(F.col("public_url")).alias("public_url"),
        missing_token(F.col("description")).alias("description"),
        rounded_decimal(parse_decimal(F.col("laengengrad"))).alias("lat"),
        rounded_decimal(parse_decimal(F.col("breitengrad"))).alias("lon"),
        *[parse_int(F.col(c)).alias(c) for c in SITE_COUNT_COLUMNS],
        fee.alias("has_fee"), missing_token(F.col("fee_description")).alias("fee_description"),
        sup.alias("is_supervised"), stay.alias("max_stay"),
        height_cm(F.col("max_height")).alias("max_height"),
        opening_hours(F.col("open_24_7")).alias("opening_hours"),
        updated.alias("__updated"),
        (fee_bad | sup_bad | stay_bad).alias("__bad_cells"))
    latest = F.max("__updated").over(Window.partitionBy("payload_id"))
    return sites.withColumn("static_data_updated_at", F.coalesce(F.col("__updated"), latest)).drop("__updated")


def checked_workbook_sites(spark: SparkSession, tables_dir: str):
    """(accepted sites, rejects with uid, field and reason)."""
    from feedforge.operators.validation import check, collect_errors, quarantine, validate_sites as v3

    sites = v3(workbook_sites(spark, tables_dir), SITE_COUNT_COLUMNS)
    sites = sites.withColumn("errors", F.concat(
        F.col("errors"), collect_errors(check(F.col("__bad_cells"), "cells", "unreadable_value")))).drop(
        "__bad_cells")
    return quarantine(sites, keys=("payload_id", "source_id", "row_num", "uid"))


def convert_workbook_sites(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Validated static sites from pushed standard workbooks; failing rows
    are set aside with field and reason (written to ``rejects_dir``)."""
    accepted, rejects = checked_workbook_sites(spark, tables_dir)
    if rejects_dir:
        rejects.write.mode("errorifexists").parquet(rejects_dir)
    return accepted


def validate_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook site with its first failed check (null when valid)."""
    from feedforge.operators.validation import first_error_code, validate_sites as v3

    sites = v3(workbook_sites(spark, tables_dir), SITE_COUNT_COLUMNS)
    return sites.select("payload_id", "row_num", "uid", "name", "type", "lat", "lon", "has_realtime_data",
                        F.get(F.col("errors"), 0).getField("field").alias("error_field"),
                        first_error_code(F.col("errors")).alias("error"))


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook import: source details and the number of rejected static
    records; realtime records are not part of a workbook import, so their
    count is null.  An import whose every row failed is FAILED."""
    from feedforge.operators.joins import small_side

    _, rejects = checked_workbook_sites(spark, tables_dir)
    rows = read_table(spark, tables_dir, "sheet_rows", ["payload_id", "source_id", "row_num"])
    per = rows.groupBy("payload_id", "source_id").agg(F.count_distinct("row_num").alias("__rows"))
    bad = rejects.groupBy("payload_id").agg(F.count_distinct("row_num").alias("static_error_count"))
    feeds = small_side(read_table(spark, tables_dir, "feeds", ["source_id", "name", "public_url",
                                                               "attribution_license", "attribution_contributor",
                                                               "attribution_url"]))
    out = per.join(bad, "payload_id", "left").join(feeds, "source_id", "left")
    errors = F.coalesce(F.col("static_error_count"), F.lit(0)).cast("bigint")
    return out.select(
        "payload_id", "source_id", "name",
        F.when(errors >= F.col("__rows"), "FAILED").otherwise("ACTIVE").alias("status"),
        "public_url", "attribution_license", "attribution_contributor", "attribution_url",
        errors.alias("static_error_count"), F.lit(None).cast("bigint").alias("realtime_error_count"))
