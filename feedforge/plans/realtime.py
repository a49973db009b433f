"""Jobs over pushed strict realtime records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.text import map_values
from feedforge.functions.times import whole_seconds
from feedforge.operators.export import record_documents, write_partitioned_text
from feedforge.operators.joins import lookup_required as lookup
from feedforge.operators.validation import quarantine, validate_realtime
from feedforge.sources.tables import REALTIME_COUNT_COLUMNS, read_table


def realtime_status(col):
    """Strict opening status to loose reading status; anything else unknown."""
    return map_values(F.upper(F.trim(col)), vocab.OPENING_TO_READING_STATUS, "unknown")


def realtime_to_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project strict realtime records to loose readings, completing the
    occupied count from capacity; ``valid`` is false for negative free counts."""
    rec = read_table(spark, tables_dir, "status_records")
    rec = rec.filter(F.col("uid").isNotNull())
    cap, free = F.col("realtime_capacity"), F.col("realtime_free_capacity")
    return rec.select(
        "payload_id", "source_id", F.col("uid").alias("id"),
        whole_seconds(F.col("realtime_data_updated_at")).alias("lot_timestamp"),
        realtime_status(F.col("realtime_opening_status")).alias("status"),
        cap.alias("capacity"), free.alias("num_free"),
        F.try_subtract(cap, free).alias("num_occupied"),
        F.coalesce(free >= 0, F.lit(True)).alias("valid"))


REALTIME_TO_READINGS_SQL = """
SELECT payload_id, source_id, uid AS id, date_trunc('second', realtime_data_updated_at) AS lot_timestamp,
  CASE upper(trim(realtime_opening_status)) WHEN 'OPEN' THEN 'open' WHEN 'CLOSED' THEN 'closed' ELSE 'unknown' END AS status,
  realtime_capacity AS capacity, realtime_free_capacity AS num_free,
  realtime_capacity - realtime_free_capacity AS num_occupied,
  coalesce(realtime_free_capacity >= 0, true) AS valid
FROM status_records WHERE uid IS NOT NULL
"""

REALTIME_COLUMNS = ("payload_id", "source_id", "uid", "realtime_data_updated_at",
                    "realtime_opening_status") + REALTIME_COUNT_COLUMNS


def checked_realtime(spark: SparkSession, tables_dir: str):
    """(accepted, rejects) of the pushed realtime records, identical repeats once."""
    rec = read_table(spark, tables_dir, "status_records").dropDuplicates()
    checked = validate_realtime(rec, REALTIME_COUNT_COLUMNS)
    return quarantine(checked, keys=("payload_id", "source_id", "uid"))


def import_realtime_status(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Valid realtime records with a normalized opening status and all counts as they
    came.  Failing rows go to rejects with payload, uid, field and reason."""
    accepted, rejects = checked_realtime(spark, tables_dir)
    if rejects_dir:
        rejects.write.mode("errorifexists").parquet(rejects_dir)
    return accepted.select(*REALTIME_COLUMNS)


IMPORT_REALTIME_STATUS_SQL = """
SELECT * REPLACE (CASE WHEN upper(trim(realtime_opening_status)) IN ('OPEN','CLOSED','UNKNOWN')
                       THEN upper(trim(realtime_opening_status)) ELSE 'UNKNOWN' END AS realtime_opening_status)
FROM (SELECT DISTINCT * FROM status_records)
WHERE uid IS NOT NULL AND realtime_data_updated_at IS NOT NULL
  AND coalesce(realtime_capacity >= 0, true) AND coalesce(realtime_free_capacity >= 0, true)
  AND coalesce(realtime_capacity_disabled >= 0, true) AND coalesce(realtime_free_capacity_disabled >= 0, true)
  AND coalesce(realtime_capacity_woman >= 0, true) AND coalesce(realtime_free_capacity_woman >= 0, true)
  AND coalesce(realtime_capacity_family >= 0, true) AND coalesce(realtime_free_capacity_family >= 0, true)
  AND coalesce(realtime_capacity_charging >= 0, true) AND coalesce(realtime_free_capacity_charging >= 0, true)
  AND coalesce(realtime_capacity_carsharing >= 0, true) AND coalesce(realtime_free_capacity_carsharing >= 0, true)
  AND coalesce(realtime_capacity_truck >= 0, true) AND coalesce(realtime_free_capacity_truck >= 0, true)
  AND coalesce(realtime_capacity_bus >= 0, true) AND coalesce(realtime_free_capacity_bus >= 0, true)
"""


def lookup_required(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Match realtime records to catalog lots by source and uid; unmatched
    records are errors (written to ``rejects_dir`` when given)."""
    rec = read_table(spark, tables_dir, "status_records", ["payload_id", "source_id", "uid"])
    cat = (read_table(spark, tables_dir, "lot_catalog", ["source_id", "lot_id", "capacity"])
           .groupBy("source_id", "lot_id").agg(F.max("capacity").alias("catalog_capacity"))
           .withColumnRenamed("source_id", "__cat_source"))
    out = lookup(rec, cat, ["source_id", "uid"], ["__cat_source", "lot_id"])
    out = out.select("payload_id", "source_id", "uid", "matched", "catalog_capacity")
    if rejects_dir:
        (out.filter(~F.col("matched")).withColumn("code", F.lit("unknown_lot"))
         .write.mode("errorifexists").parquet(rejects_dir))
    return out


LOOKUP_REQUIRED_SQL = """
WITH cat AS (SELECT source_id, lot_id, max(capacity) AS catalog_capacity FROM lot_catalog GROUP BY 1, 2)
SELECT r.payload_id, r.source_id, r.uid, c.lot_id IS NOT NULL AS matched, c.catalog_capacity
FROM status_records r LEFT JOIN cat c ON c.source_id = r.source_id AND c.lot_id = r.uid
"""


def export_records_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per realtime record with a uid: nulls dropped, times
    in UTC with ``Z``.  With ``out_dir`` the documents are written as JSON
    lines partitioned by source."""
    rec = read_table(spark, tables_dir, "status_records").filter(F.col("uid").isNotNull())
    docs = record_documents(rec, exclude=("payload_id", "source_id"),
                            time_columns=("realtime_data_updated_at",))
    docs = docs.select("payload_id", "source_id", "uid", "doc")
    if out_dir:
        write_partitioned_text(docs, out_dir, "source_id")
    return docs
