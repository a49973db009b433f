"""Jobs over readings extracted from feeds (the occupancy fact table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.text import utrim
from feedforge.functions.times import DEFAULT_ZONE, whole_seconds, with_parsed_time
from feedforge.operators.cleaning import mask_sentinels as mask
from feedforge.operators.joins import remap_ids, small_side
from feedforge.operators.validation import first_error_code, quarantine, validate_readings as check
from feedforge.plans.realtime import realtime_status
from feedforge.sources.tables import read_table, spread


def mask_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null placeholder numbers in readings."""
    occ = read_table(spark, tables_dir, "occupancy",
                     ["payload_id", "pos", "lot_id", "status", "num_free", "num_occupied", "capacity"])
    return mask(occ)


MASK_SENTINELS_SQL = """
SELECT payload_id, pos, lot_id, status,
  CASE WHEN num_free < 0 OR (lower(trim(status)) = 'closed' AND num_free = 0) THEN NULL ELSE num_free END AS num_free,
  CASE WHEN num_occupied < 0 OR (lower(trim(status)) = 'closed' AND num_occupied = 0) THEN NULL ELSE num_occupied END AS num_occupied,
  CASE WHEN capacity <= 0 THEN NULL ELSE capacity END AS capacity
FROM occupancy
"""


def validate_readings(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Each reading with its first error: unknown status (as stored) or
    counts that do not add up to capacity."""
    occ = read_table(spark, tables_dir, "occupancy",
                     ["payload_id", "pos", "lot_id", "status", "num_free", "num_occupied", "capacity"])
    checked = check(occ)
    if rejects_dir:
        _, rejects = quarantine(checked, keys=("payload_id", "pos", "lot_id"))
        rejects.write.mode("errorifexists").parquet(rejects_dir)
    return checked.select("payload_id", "pos", "lot_id", first_error_code(F.col("errors")).alias("error"))


VALIDATE_READINGS_SQL = """
SELECT payload_id, pos, lot_id,
  CASE WHEN status IS NULL OR status NOT IN ('open','closed','unknown','nodata','error') THEN 'status'
       WHEN capacity IS NOT NULL AND num_free IS NOT NULL AND num_occupied IS NOT NULL
            AND num_free + num_occupied <> capacity THEN 'counts' END AS error
FROM occupancy
"""


def remap_lot_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map renamed lots to their current ID by one alias hop."""
    occ = read_table(spark, tables_dir, "occupancy", ["payload_id", "pos", "source_id", "lot_id"])
    aliases = read_table(spark, tables_dir, "lot_aliases")
    return remap_ids(occ, aliases).select("payload_id", "pos", "source_id", "lot_id", "renamed")


REMAP_LOT_IDS_SQL = """
WITH a AS (SELECT source_id, old_id, min(new_id) AS new_id FROM lot_aliases GROUP BY 1, 2)
SELECT o.payload_id, o.pos, o.source_id, coalesce(a.new_id, o.lot_id) AS lot_id, a.new_id IS NOT NULL AS renamed
FROM occupancy o LEFT JOIN a ON a.source_id = o.source_id AND a.old_id = o.lot_id
"""


def select_sources(spark: SparkSession, tables_dir: str, source_ids=()) -> DataFrame:
    """Readings of the listed sources that are also in feeds; an empty list
    means every source in feeds.  The list filter reaches the Parquet scan."""
    occ = read_table(spark, tables_dir, "occupancy", ["payload_id", "source_id", "pos", "lot_id", "num_free"])
    feeds = read_table(spark, tables_dir, "feeds", ["source_id"])
    if source_ids:
        occ = occ.filter(F.col("source_id").isin(list(source_ids)))
        feeds = feeds.filter(F.col("source_id").isin(list(source_ids)))
    return occ.join(small_side(feeds), "source_id", "left_semi").select(
        "payload_id", "source_id", "pos", "lot_id", "num_free")


SELECT_SOURCES_SQL = """
SELECT payload_id, source_id, pos, lot_id, num_free FROM occupancy
WHERE source_id IN (SELECT source_id FROM feeds)
"""


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources' own reading times to UTC whole seconds; ``bad`` marks texts
    that cannot be read (format, impossible date, unknown zone, a local time
    that does not exist or is ambiguous)."""
    occ = spread(read_table(spark, tables_dir, "occupancy", ["payload_id", "pos", "lot_id", "source_id",
                                                             "observed_text"]), "payload_id")
    zones = read_table(spark, tables_dir, "feeds", ["source_id", "timezone"]).select(
        "source_id", F.coalesce(utrim(F.col("timezone")), F.lit(DEFAULT_ZONE)).alias("__zone"))
    joined = occ.join(small_side(zones), "source_id", "left").withColumns({
        "__text": utrim(F.col("observed_text")),
        "__zone": F.coalesce(F.col("__zone"), F.lit(DEFAULT_ZONE)),
    })
    parsed = with_parsed_time(joined, "__text", "__zone", "__secs", colon=True)
    return parsed.select("payload_id", "pos", "lot_id",
                         F.timestamp_seconds(F.col("__secs")).alias("observed_at"),
                         F.col("__secs").isNull().alias("bad"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose readings and strict realtime records, projected to readings, in
    one table; repeats kept."""
    occ = read_table(spark, tables_dir, "occupancy").select(
        F.lit("loose").alias("origin"), "payload_id", "source_id", F.col("lot_id").alias("id"),
        F.col("fetched_at").alias("timestamp"), "status", "num_free", "num_occupied", "capacity")
    rec = read_table(spark, tables_dir, "status_records").filter(F.col("uid").isNotNull()).select(
        F.lit("strict").alias("origin"), "payload_id", "source_id", F.col("uid").alias("id"),
        whole_seconds(F.col("realtime_data_updated_at")).alias("timestamp"),
        realtime_status(F.col("realtime_opening_status")).alias("status"),
        F.col("realtime_free_capacity").alias("num_free"),
        F.lit(None).cast("int").alias("num_occupied"),
        F.col("realtime_capacity").alias("capacity"))
    return occ.unionByName(rec)


UNION_SOURCES_SQL = """
SELECT 'loose' AS origin, payload_id, source_id, lot_id AS id, fetched_at AS "timestamp", status,
       num_free, num_occupied, capacity FROM occupancy
UNION ALL
SELECT 'strict', payload_id, source_id, uid, date_trunc('second', realtime_data_updated_at),
  CASE upper(trim(realtime_opening_status)) WHEN 'OPEN' THEN 'open' WHEN 'CLOSED' THEN 'closed' ELSE 'unknown' END,
  realtime_free_capacity, NULL::INTEGER, realtime_capacity
FROM status_records WHERE uid IS NOT NULL
"""


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that must be unique but repeat: source IDs in feeds, lot IDs
    within a source's catalog, reading lot IDs within a fetch."""
    from feedforge.operators.aggregation import repeated_keys

    feeds = read_table(spark, tables_dir, "feeds", ["source_id"])
    cat = read_table(spark, tables_dir, "lot_catalog", ["source_id", "lot_id"])
    occ = read_table(spark, tables_dir, "occupancy").dropDuplicates()
    return (repeated_keys(feeds, "feeds", "source_id", None)
            .unionByName(repeated_keys(cat, "catalog", "lot_id", "source_id"))
            .unionByName(repeated_keys(occ, "reading", "lot_id", "payload_id")))


FIND_DUPLICATE_KEYS_SQL = """
SELECT 'feeds' AS scope, NULL::VARCHAR AS parent, source_id AS key, count(*) AS n FROM feeds GROUP BY source_id HAVING count(*) >= 2
UNION ALL
SELECT 'catalog', source_id, lot_id, count(*) FROM lot_catalog GROUP BY source_id, lot_id HAVING count(*) >= 2
UNION ALL
SELECT 'reading', payload_id, lot_id, count(*) FROM (SELECT DISTINCT * FROM occupancy) GROUP BY payload_id, lot_id HAVING count(*) >= 2
"""


# ------------------------------------------------------------ record filters and sub-lot merge

# Record filters: name and the condition under which a reading is dropped.
DEFAULT_RECORD_RULES = {
    "unnamed": lambda: F.col("lot_id").isNull() | (F.trim(F.col("lot_id")) == ""),
    "placeholder": lambda: F.lower(F.col("lot_id")).rlike("unbekannt|unknown|placeholder"),
    "unfinished": lambda: F.col("num_free").isNull() & F.col("num_occupied").isNull()
    & F.col("capacity").isNull() & F.col("status").isNull(),
    "not_live": lambda: F.lower(F.trim(F.col("status"))).isin("offline", "nodata")
    & F.col("num_free").isNull() & F.col("num_occupied").isNull(),
}


def filter_records(spark: SparkSession, tables_dir: str, rules_by_source: dict | None = None,
                   dropped_dir: str | None = None) -> DataFrame:
    """Readings left after dropping unnamed, unfinished, non-live and
    placeholder records.  ``rules_by_source`` maps a source to the rule names
    it uses; other sources use all default rules.  Dropped rows carry the
    first rule that removed them."""
    occ = read_table(spark, tables_dir, "occupancy")
    rules_by_source = rules_by_source or {}
    reason = None
    for name, rule in DEFAULT_RECORD_RULES.items():
        applies = F.lit(True)
        listed = [s for s, names in rules_by_source.items() if name not in names]
        if listed:
            applies = ~F.col("source_id").isin(listed)
        cond = applies & F.coalesce(rule(), F.lit(False))
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
    marked = occ.withColumn("__drop", reason)
    if dropped_dir:
        marked.filter(F.col("__drop").isNotNull()).withColumnRenamed("__drop", "reason").write.mode(
            "errorifexists").parquet(dropped_dir)
    return marked.filter(F.col("__drop").isNull()).drop("__drop")


def merge_sublots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sub-lots merged into lots by a code map (the alias table maps
    a sub-lot code to its lot): capacity and occupied are summed, free is
    recomputed and the first sub-lot's time text is kept.  Unmapped codes
    are not part of the result."""
    occ = read_table(spark, tables_dir, "occupancy").dropDuplicates()
    codes = small_side(read_table(spark, tables_dir, "lot_aliases").groupBy("source_id", "old_id")
                       .agg(F.min("new_id").alias("new_id")))
    mapped = occ.join(codes, (occ.source_id == codes.source_id) & (occ.lot_id == codes.old_id)).drop(
        codes.source_id)
    # A sub-lot that landed twice in a fetch counts once, as it landed first.
    landing = ["ingested_at", "pos", "capacity", "num_occupied", "observed_text", "fetched_at"]
    mapped = (mapped.groupBy("payload_id", "source_id", "new_id", "lot_id").agg(F.min(F.struct(*landing)).alias("__r"))
              .select("payload_id", "source_id", "new_id", "__r.*"))
    merged = mapped.groupBy("payload_id", "source_id", F.col("new_id").alias("lot_id")).agg(
        F.sum("capacity").alias("capacity"), F.sum("num_occupied").alias("num_occupied"),
        F.min_by("observed_text", "pos").alias("observed_text"), F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("n_sublots"))
    return merged.withColumn("num_free", F.try_subtract("capacity", "num_occupied"))
