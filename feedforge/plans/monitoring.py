"""Feed monitoring and history jobs over readings and fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.times import utc_date, utc_hour
from feedforge.operators.ordered import previous_in_order
from feedforge.sources.tables import read_table


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with identical repeated rows counted once.

    Identical rows share their fetch, so one shuffle by ``payload_id`` (a
    bounded key) both removes repeats and leaves the readings grouped by
    fetch for per-fetch aggregates; a narrow scan is spread over all cores.
    """
    return read_table(spark, tables_dir, "occupancy").repartition("payload_id").dropDuplicates()


def _lag_micros():
    return F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("fetched_at"))


def fetch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day of fetch: rows, fetches, the greatest landing
    delay in whole seconds and the rows that landed over an hour late."""
    occ = distinct_readings(spark, tables_dir).withColumns({
        "day": utc_date(F.col("fetched_at")),
        "__lag": _lag_micros(),
    })
    return occ.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("payload_id").alias("n_fetches"),
        F.expr("max(__lag) div 1000000").alias("max_lag_s"),
        F.count_if(F.col("__lag") > 3600 * 1_000_000).alias("n_late"))


FETCH_LATENCY_REPORT_SQL = """
SELECT source_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
  count(DISTINCT payload_id) AS n_fetches,
  CAST(trunc(max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_lag_s,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM occupancy) GROUP BY 1, 2
"""


def hourly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot and UTC hour of day, the mean occupied share of capacity."""
    occ = distinct_readings(spark, tables_dir)
    occupied = F.coalesce(F.col("num_occupied"), F.try_subtract("capacity", "num_free"))
    counted = occ.filter((F.col("capacity") > 0) & occupied.isNotNull()).select(
        "source_id", "lot_id", utc_hour(F.col("fetched_at")).alias("hour"),
        (occupied / F.col("capacity")).alias("share"))
    return counted.groupBy("source_id", "lot_id", "hour").agg(
        F.avg("share").alias("mean_share"), F.count(F.lit(1)).alias("n"))


HOURLY_OCCUPANCY_PROFILE_SQL = """
SELECT source_id, lot_id, CAST(hour(fetched_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  avg(coalesce(num_occupied, capacity - num_free) / capacity) AS mean_share, count(*) AS n
FROM (SELECT DISTINCT * FROM occupancy)
WHERE capacity > 0 AND coalesce(num_occupied, capacity - num_free) IS NOT NULL
GROUP BY 1, 2, 3
"""


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: fetches, the latest fetch time and the fetches that no
    reader can use (empty body, or a missing or unknown format)."""
    feeds = read_table(spark, tables_dir, "feeds", ["source_id"])
    fetches = read_table(spark, tables_dir, "fetches", ["source_id", "fetched_at", "format", "content"])
    unusable = (F.length(F.col("content")) == 0) | ~F.coalesce(
        F.col("format").isin(*vocab.PAYLOAD_KINDS), F.lit(False))
    per = fetches.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_if(unusable).alias("n_unusable"))
    return feeds.join(per, "source_id", "left").select(
        "source_id", F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"),
        "last_fetched_at", F.coalesce("n_unusable", F.lit(0)).cast("bigint").alias("n_unusable"))


SOURCE_FRESHNESS_SQL = """
SELECT f.source_id, count(p.source_id) AS n_payloads, max(p.fetched_at) AS last_fetched_at,
  count(p.source_id) FILTER (WHERE octet_length(p.content) = 0 OR p.format IS NULL
     OR p.format NOT IN ('json','geojson','csv','xml','rss','html','xlsx')) AS n_unusable
FROM feeds f LEFT JOIN fetches p ON p.source_id = f.source_id GROUP BY f.source_id
"""


def capacity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots whose live capacity differs from their single catalog entry:
    how many readings differ, out of how many, and by how much at most.

    Readings are first reduced to (lot, capacity) counts, so the catalog join
    sees one row per distinct live capacity of a lot, not one per reading.
    """
    occ = distinct_readings(spark, tables_dir).filter(F.col("capacity").isNotNull())
    per_value = occ.groupBy("source_id", "lot_id", "capacity").agg(F.count(F.lit(1)).alias("__n"))
    cat = (read_table(spark, tables_dir, "lot_catalog", ["source_id", "lot_id", "capacity"])
           .groupBy("source_id", "lot_id")
           .agg(F.count(F.lit(1)).alias("__entries"), F.max("capacity").alias("catalog_capacity"))
           .filter((F.col("__entries") == 1) & F.col("catalog_capacity").isNotNull())
           .drop("__entries"))
    joined = per_value.join(cat, ["source_id", "lot_id"], "inner")
    differs = F.col("capacity") != F.col("catalog_capacity")
    out = joined.groupBy("source_id", "lot_id", "catalog_capacity").agg(
        F.sum("__n").alias("n_rows"),
        F.sum(F.when(differs, F.col("__n")).otherwise(0)).alias("n_diff"),
        F.max(F.abs(F.try_subtract("capacity", "catalog_capacity"))).alias("max_abs_diff"))
    return out.filter(F.col("n_diff") > 0).select(
        "source_id", "lot_id", "catalog_capacity", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_diff").cast("bigint").alias("n_diff"), F.col("max_abs_diff").cast("int").alias("max_abs_diff"))


CAPACITY_DRIFT_SQL = """
WITH cat AS (SELECT source_id, lot_id, max(capacity) AS catalog_capacity FROM lot_catalog
             GROUP BY 1, 2 HAVING count(*) = 1 AND max(capacity) IS NOT NULL),
o AS (SELECT * FROM (SELECT DISTINCT * FROM occupancy) WHERE capacity IS NOT NULL)
SELECT o.source_id, o.lot_id, c.catalog_capacity, count(*) AS n_rows,
  count(*) FILTER (WHERE o.capacity <> c.catalog_capacity) AS n_diff,
  CAST(max(abs(o.capacity - c.catalog_capacity)) AS INTEGER) AS max_abs_diff
FROM o JOIN cat c USING (source_id, lot_id)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE o.capacity <> c.catalog_capacity) > 0
"""


def occupancy_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot, free counts in fetch order with the change from the previous
    fetch.  A fetch reporting a lot twice is left out for that lot."""
    occ = distinct_readings(spark, tables_dir)
    once = (occ.groupBy("source_id", "lot_id", "payload_id")
            .agg(F.count(F.lit(1)).alias("__n"), F.min("fetched_at").alias("fetched_at"),
                 F.min("num_free").alias("num_free"))
            .filter(F.col("__n") == 1).drop("__n"))
    # A lot has one row a fetch, so even a fetch each minute gives a week about
    # 10,000 rows.  Rows without a source or lot are compared within the hour.
    hour = F.floor(F.unix_seconds(F.col("fetched_at")) / 3600)
    nameless = F.col("source_id").isNull() | F.col("lot_id").isNull()
    spans = once.withColumn("__span", F.when(nameless, hour).otherwise(F.floor(hour / (7 * 24))))
    with_prev = previous_in_order(spans, ["source_id", "lot_id"], ["fetched_at", "payload_id"],
                                  "num_free", "__span", out="prev_free")
    return with_prev.select("source_id", "lot_id", "payload_id", "fetched_at", "num_free", "prev_free",
                            F.try_subtract("num_free", "prev_free").alias("delta"))


OCCUPANCY_TIME_SERIES_SQL = """
WITH o AS (SELECT source_id, lot_id, payload_id, min(fetched_at) AS fetched_at, min(num_free) AS num_free
           FROM (SELECT DISTINCT * FROM occupancy) GROUP BY 1, 2, 3 HAVING count(*) = 1)
SELECT source_id, lot_id, payload_id, fetched_at, num_free,
  lag(num_free) OVER (PARTITION BY source_id, lot_id ORDER BY fetched_at, payload_id) AS prev_free,
  num_free - lag(num_free) OVER (PARTITION BY source_id, lot_id ORDER BY fetched_at, payload_id) AS delta
FROM o
"""
