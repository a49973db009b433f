"""Row validation.  Bad data never raises: each check yields an error struct
``(field, code)`` and rows carry ``errors: array<struct<field, code>>`` whose
first element is the row's first failing check.  ``quarantine`` splits
accepted rows from rejects without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.text import classify_by_keywords, nullif_empty
from feedforge.operators.cleaning import counts_conflict

ERROR_TYPE = "array<struct<field:string,code:string>>"


def check(cond: Column, field: str, code: str) -> Column:
    """An error struct when ``cond`` is true, else null."""
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(code).alias("code")))


def collect_errors(*checks: Column) -> Column:
    """Array of the errors that apply, in check order."""
    return F.array_compact(F.array(*checks)).cast(ERROR_TYPE)


def first_error_code(errors: Column) -> Column:
    return F.get(errors, 0).getField("code")


def quarantine(df: DataFrame, errors: str = "errors", keys=()) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (no error) and rejects (one row per error
    with ``keys``, ``field`` and ``code``).  Persist ``df`` first when both
    outputs are consumed, so the input is read once."""
    accepted = df.filter(F.size(errors) == 0).drop(errors)
    rejects = (df.filter(F.size(errors) > 0)
               .select(*keys, F.inline(errors)))
    return accepted, rejects


# ---------------------------------------------------------------- lots

def validate_lots(df: DataFrame) -> DataFrame:
    """Place each lot's type and check its coordinates.

    A listed type is kept, a null type is guessed from the name and any other
    text from its own words; a type that cannot be placed is an error, as are
    coordinates that are half missing or outside -180..180.  Empty addresses
    and public URLs become null.
    """
    t = F.col("type")
    placed = (F.when(t.isin(*vocab.LOT_TYPES), t)
              .when(t.isNull(), classify_by_keywords(F.col("name")))
              .otherwise(classify_by_keywords(t)))
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_coords = ((lat.isNotNull() | lon.isNotNull())
                  & (lat.isNull() | lon.isNull()
                     | ~lat.between(-180, 180) | ~lon.between(-180, 180)))
    out = df.withColumns({
        "type": placed,
        "address": nullif_empty(F.col("address")),
        "public_url": nullif_empty(F.col("public_url")),
    })
    return out.withColumn("errors", collect_errors(
        check(F.col("type").isNull(), "type", "type_unknown"),
        check(bad_coords, "coordinates", "coordinates")))


# ------------------------------------------------------------ readings

def validate_readings(df: DataFrame) -> DataFrame:
    """A reading needs a status from the vocabulary, exactly as stored, and
    counts that add up to capacity when all three are given."""
    return df.withColumn("errors", collect_errors(
        check(~F.coalesce(F.col("status").isin(*vocab.READING_STATUSES), F.lit(False)),
              "status", "status"),
        check(counts_conflict(F.col("capacity"), F.col("num_free"), F.col("num_occupied")),
              "counts", "counts")))


# ------------------------------------------------------------ realtime

def validate_realtime(df: DataFrame, count_columns) -> DataFrame:
    """A strict realtime record needs a uid and an update time, and every
    count must be null or at least 0.  The opening status is normalized to
    OPEN, CLOSED or UNKNOWN."""
    checks = [check(F.col("uid").isNull(), "uid", "required"),
              check(F.col("realtime_data_updated_at").isNull(), "realtime_data_updated_at", "required")]
    checks += [check(F.col(c) < 0, c, "negative") for c in count_columns]
    status = F.upper(F.trim(F.col("realtime_opening_status")))
    return df.withColumns({
        "realtime_opening_status": F.when(status.isin(*vocab.OPENING_STATUSES), status)
                                    .otherwise(F.lit("UNKNOWN")),
        "errors": collect_errors(*checks),
    })


# --------------------------------------------------------------- sites

SITE_TEXT_LIMITS = {"uid": 256, "name": 256, "operator_name": 256, "fee_description": 256, "address": 512,
                    "opening_hours": 512, "public_url": 4096, "description": 4096}


def validate_sites(df: DataFrame, count_columns=()) -> DataFrame:
    """Static site checks: uid, name, update time and both coordinates are
    required; texts within their lengths; type in the vocabulary; counts at
    least 0; latitude within +-90, longitude within +-180 and not (0, 0).
    Fills ``has_realtime_data`` with false."""
    checks = [check(F.col("uid").isNull() | (F.length("uid") < 1), "uid", "required"),
              check(F.col("name").isNull() | (F.length("name") < 1), "name", "required"),
              check(F.col("static_data_updated_at").isNull(), "static_data_updated_at", "required"),
              check(F.col("lat").isNull(), "lat", "required"),
              check(F.col("lon").isNull(), "lon", "required")]
    checks += [check(F.length(F.col(c)) > n, c, "too_long") for c, n in SITE_TEXT_LIMITS.items() if c in df.columns]
    checks += [check(~F.col("type").isin(*vocab.SITE_TYPES), "type", "unknown_type"),
               check(~F.col("lat").between(-90, 90), "lat", "out_of_range"),
               check(~F.col("lon").between(-180, 180), "lon", "out_of_range"),
               check((F.col("lat") == 0) & (F.col("lon") == 0), "lat", "null_island")]
    checks += [check(F.col(c) < 0, c, "negative") for c in count_columns]
    return df.withColumns({
        "has_realtime_data": F.coalesce(F.col("has_realtime_data"), F.lit(False))
        if "has_realtime_data" in df.columns else F.lit(False),
        "errors": collect_errors(*checks),
    })
