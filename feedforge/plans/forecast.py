"""Forecasts of how full lots will be, learned from their history.

The model is a table of mean shares: of all lots, each source, each lot, and each lot by hour
of the day and of the week.  A finer mean counts the more, the more readings it rests on; with
few it leans on the coarser one, so lots without history have a forecast too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans.guidance import single_readings
from feedforge.sources.tables import read_table
from feedforge.storage import shared_root

# Levels from coarse to fine with the columns that tell their groups apart, and the readings
# that the coarser level's mean stands for.
LEVELS = ((), ("source_id",), ("source_id", "lot_id"), ("source_id", "lot_id", "day_hour"), ("source_id", "lot_id", "week_hour"))
PRIOR_READINGS = 20


def with_slots(readings: DataFrame) -> DataFrame:
    """Add the hour of the day and of the week in UTC."""
    hour = F.floor(F.unix_seconds("fetched_at") / 3600)
    return readings.withColumns({"day_hour": F.pmod(hour, F.lit(24)).cast("int"), "week_hour": F.pmod(hour, F.lit(168)).cast("int")})


def train(shares: DataFrame, folder: str) -> None:
    """Learn from readings (``source_id``, ``lot_id``, ``fetched_at``, ``share``) and store the
    model in ``folder``, which must be new: one table for each level.

    Every level is summed up from the next finer one; readings are read once.
    """
    sums = (F.sum("total").alias("total"), F.sum("n").alias("n"))
    spark, finer = shares.sparkSession, with_slots(shares).withColumns({"total": F.col("share"), "n": F.lit(1)})
    finer.groupBy("source_id", "lot_id", "day_hour", "week_hour").agg(*sums).write.parquet(f"{folder}/level=4")
    for level in range(3, -1, -1):
        finer = spark.read.parquet(f"{folder}/level={level + 1}")
        finer.groupBy(*LEVELS[level]).agg(*sums).write.parquet(f"{folder}/level={level}")


def forecast(readings: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted``, the expected share from 0 to 1, by the model stored in ``folder``.

    It depends on source, lot and time alone.  Without any history it is a half.
    """
    spark = readings.sparkSession
    tables = [spark.read.parquet(f"{folder}/level={level}") for level in range(len(LEVELS))]
    overall = tables[0].agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.5))).first()[0]
    out, predicted = with_slots(readings), F.lit(float(overall))
    for level, keys in enumerate(LEVELS[1:], 1):
        means = tables[level].select(*keys, F.col("total").alias(f"total{level}"), F.col("n").alias(f"n{level}"))
        out = out.join(means, list(keys), "left")
        predicted = _leaning(predicted, F.col(f"total{level}"), F.col(f"n{level}"))
    return out.select(*readings.columns, F.least(F.greatest(predicted, F.lit(0.0)), F.lit(1.0)).alias("predicted"))


def _leaning(coarser: Column, total: Column, n: Column) -> Column:
    return (F.coalesce(total, F.lit(0.0)) + PRIOR_READINGS * coarser) / (F.coalesce(n, F.lit(0)) + PRIOR_READINGS)


def occupied_shares(readings: DataFrame) -> DataFrame:
    """``share`` of its spaces that each reading shows as occupied, where it is known and possible."""
    rows = single_readings(readings, "fetched_at", "num_free", "num_occupied", "capacity")
    occupied = F.coalesce("num_occupied", F.try_subtract("capacity", "num_free"))
    rows = rows.withColumn("share", F.when(F.col("capacity") > 0, occupied / F.col("capacity")))
    return rows.filter(F.col("share").between(0, 1)).select("source_id", "lot_id", "payload_id", "fetched_at", "share")


def forecast_occupancy(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from all readings but those of the last week, and forecast these.

    The model, and the mean absolute error of its forecasts and of always forecasting the mean
    training share, are stored in ``model_dir`` (new; by default below the shared folder), and so
    are the shares themselves: training, the errors and the result all read them.
    """
    model_dir = model_dir or f"{shared_root(spark)}/forecast-{uuid.uuid4().hex}"
    readings = read_table(spark, tables_dir, "occupancy")
    latest = readings.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0
    testing = F.unix_micros("fetched_at") > latest - 7 * 86_400_000_000
    occupied_shares(readings).write.parquet(f"{model_dir}/shares")
    shares = spark.read.parquet(f"{model_dir}/shares")
    train(shares.filter(~testing), f"{model_dir}/model")
    found = forecast(shares.filter(testing), f"{model_dir}/model").withColumnRenamed("share", "actual")
    mean = spark.read.parquet(f"{model_dir}/model/level=0").agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.5))).first()[0]
    found.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
              F.avg(F.abs(mean - F.col("actual"))).alias("baseline_error")).write.parquet(f"{model_dir}/errors")
    return found.select("source_id", "lot_id", "payload_id", "fetched_at", "actual", "predicted")
