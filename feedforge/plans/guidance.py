"""Jobs for drivers and planners over readings and the lot catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.operators.components import with_group
from feedforge.operators.nearby import nearest, valid_position, with_neighbours
from feedforge.sources.tables import read_table
from feedforge.storage import materialize


def placed_lots(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Catalog lots with a known position (``lat``, ``lon``); IDs that the catalog lists twice
    are ambiguous and left out."""
    lots = read_table(spark, tables_dir, "lot_catalog", ["source_id", "lot_id", "latitude", "longitude", *columns])
    values = [F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *columns]
    once = (lots.groupBy("source_id", "lot_id").agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct(*values)).alias("lot"))
            .filter("rows = 1").select("source_id", "lot_id", "lot.*"))
    return once.filter(valid_position(F.col("lat"), F.col("lon")))


def suggest_alternatives(spark: SparkSession, tables_dir: str, count: int = 3) -> DataFrame:
    """For every lot that is full or closed now, the ``count`` nearest lots with free spaces.

    A lot's newest reading counts.  Free lots of all sources are offered, however far away.
    """
    readings = read_table(spark, tables_dir, "occupancy", ["source_id", "lot_id", "fetched_at", "payload_id", "pos", "num_free", "status"])
    now = readings.groupBy("source_id", "lot_id").agg(F.max(F.struct("fetched_at", "payload_id", "pos", "num_free", "status")).alias("now"))
    lots = placed_lots(spark, tables_dir).join(now, ["source_id", "lot_id"]).select(
        "source_id", "lot_id", "lat", "lon", "now.num_free", F.lower(F.trim("now.status")).alias("status"))
    taken = lots.filter((F.col("status") == "closed") | (F.col("num_free") == 0))
    free = lots.filter((F.col("status") == "open") & (F.col("num_free") > 0)).drop("status")
    found = nearest(taken, free, count, order=("source_id", "lot_id"))
    return taken.join(found, ["lat", "lon"]).select(
        "source_id", "lot_id", "rank", F.col("point.source_id").alias("alt_source_id"), F.col("point.lot_id").alias("alt_lot_id"),
        F.col("point.num_free").alias("alt_free"), "distance_m")


def group_parking_areas(spark: SparkSession, tables_dir: str, metres: float = 100) -> DataFrame:
    """The parking area of every catalog lot, with the area's number of lots and total capacity.

    Lots at most ``metres`` apart share an area, and so do all lots joined by a chain of such
    neighbours.  An area goes by its first lot.
    """
    lots = materialize(with_neighbours(placed_lots(spark, tables_dir, "capacity"), metres, "area"))
    areas = lots.groupBy("area").agg(F.min(F.struct("source_id", "lot_id")).alias("first"), F.count(F.lit(1)).alias("n_lots"),
                                     F.sum(F.col("capacity").cast("long")).alias("area_capacity"))
    return with_group(lots, areas, "area").select(
        "source_id", "lot_id", F.col("first.source_id").alias("area_source_id"), F.col("first.lot_id").alias("area_lot_id"),
        "n_lots", "area_capacity")


def single_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """``source_id``, ``lot_id``, ``payload_id`` and ``columns`` of each fetch's reading of a lot.

    Identical repeated rows count once; a fetch that reports a lot twice otherwise is left out
    for that lot.  One aggregate does both: a lone reading is the least and greatest of its group.
    """
    keys = ["source_id", "lot_id", "payload_id"]
    row = F.struct(*columns, *[c for c in readings.columns if c not in (*keys, *columns)])
    groups = readings.groupBy(*keys).agg(F.min(row).alias("r"), F.max(row).alias("other"))
    return groups.filter(F.col("r").eqNullSafe(F.col("other"))).select(*keys, *[f"r.{c}" for c in columns])


def free_spaces() -> Column:
    """The free count, worked out from capacity where only the occupied one is given; null if below 0."""
    free = F.coalesce("num_free", F.try_subtract("capacity", "num_occupied"))
    return F.when(free >= 0, free).cast("long")


HOUR = 3_600_000_000


def city_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and full hour, the free spaces over all its lots, each by its newest reading.

    Only changes are summed up: a lot adds to the hours in which its shown count changes, and
    running sums over a source's hours carry all counts forward, so the work does not grow
    with lots times hours.
    """
    readings = read_table(spark, tables_dir, "occupancy")
    up = F.ceil(F.unix_micros("fetched_at") / F.lit(HOUR).cast("decimal(20,0)")).cast("long")
    down = F.floor(F.unix_micros("fetched_at") / F.lit(HOUR).cast("decimal(20,0)")).cast("long")
    shown = (single_readings(readings, "fetched_at", "num_free", "num_occupied", "capacity")
             .groupBy("source_id", "lot_id", up.alias("hour"))
             .agg(F.max_by(F.struct(free_spaces().alias("free")), F.struct("fetched_at", "payload_id")).alias("now")))
    before = F.lag("now").over(Window.partitionBy("source_id", "lot_id").orderBy("hour"))
    shown = shown.withColumn("before", before)
    known = lambda state: F.col(f"{state}.free").isNotNull().cast("long")
    count = lambda state: F.coalesce(F.col(f"{state}.free"), F.lit(0))
    changes = shown.groupBy("source_id", "hour").agg(
        F.sum(F.col("before").isNull().cast("long")).alias("n_lots"), F.sum(known("now") - known("before")).alias("n_known"),
        F.sum(count("now") - count("before")).alias("free"))
    hours = (readings.groupBy("source_id").agg(F.min(up).alias("first"), F.max(down).alias("last")).filter("first <= last")
             .select("source_id", F.explode(F.sequence("first", "last")).alias("hour")))
    so_far = Window.partitionBy("source_id").orderBy("hour")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("n_lots", "n_known", "free")}
    return hours.join(changes, ["source_id", "hour"], "left").withColumns(total).select(
        "source_id", F.timestamp_micros(F.col("hour") * HOUR).alias("at"), "n_lots", "n_known",
        F.when(F.col("n_known") > 0, F.col("free")).alias("free"))


def find_full_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and for how long each lot was full: runs of readings without a free space.

    Readings with an unknown count, or of a closed lot without free spaces, are skipped.  A
    period ends with the first later reading that shows free spaces, null while it lasts.
    """
    readings = single_readings(read_table(spark, tables_dir, "occupancy"), "fetched_at", "num_free", "num_occupied", "capacity", "status")
    readings = readings.withColumn("free", F.coalesce("num_free", F.try_subtract("capacity", "num_occupied"))).filter(
        (F.col("free") > 0) | (F.col("free") == 0) & ~F.coalesce(F.lower(F.trim("status")) == "closed", F.lit(False)))
    order = Window.partitionBy("source_id", "lot_id").orderBy("fetched_at", "payload_id")
    # Readings of one full period have as many free ones before them.
    runs = readings.withColumns({"run": F.sum((F.col("free") > 0).cast("long")).over(order), "next": F.lead("fetched_at").over(order)})
    place = F.struct("fetched_at", "payload_id")
    return (runs.filter("free = 0").groupBy("source_id", "lot_id", "run")
            .agg(F.min(place).alias("first"), F.max_by("next", place).alias("ended_at"), F.count(F.lit(1)).alias("n_readings"))
            .select("source_id", "lot_id", "first.payload_id", F.col("first.fetched_at").alias("started_at"), "ended_at", "n_readings"))
