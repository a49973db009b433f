"""Stateful jobs: the stream equals the batch result whatever the batch
boundaries and restarts; merging state in steps equals merging at once."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from feedforge.sources.tables import read_table
from feedforge.streaming import occupancy
from oracle import assert_same


def _land_in_parts(spark, tables, table, parts, latest_first=False):
    """Write ``table`` as ``parts`` files ordered by landing time; return the folder."""
    folder = tempfile.mkdtemp(prefix=f"landed-{table}-")
    df = read_table(spark, tables, table)
    order = F.col("ingested_at" if table == "occupancy" else "realtime_data_updated_at")
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(
        order.desc_nulls_last() if latest_first else order.asc_nulls_first(), F.rand(5))))
    for i in range(1, parts + 1):
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:02d}"))
    return folder


def _readings(spark, *readings):
    """Readings (fetch, lot, hour, free places) of one source."""
    at = lambda hour: datetime.datetime(2024, 3, 1, hour, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame(
        [(p, "s", at(hour), at(hour), 0, lot, None, "open", free, None, 50) for p, lot, hour, free in readings],
        "payload_id string, source_id string, fetched_at timestamp, ingested_at timestamp, pos int, lot_id string,"
        " observed_text string, status string, num_free int, num_occupied int, capacity int")


def _latest(merged):
    return {r.lot_id: (r.payload_id, r.num_free, r.n_fetches) for r in merged.collect()}


def test_landed_values_are_kept_only_where_cleaning_changes_them(spark):
    at = datetime.datetime(2024, 3, 1, 8)
    batch = spark.createDataFrame([("p", 0, "s", "lot", at, at, " OPEN ", None, 3, 10)],
                                  "payload_id string, pos int, source_id string, lot_id string, fetched_at timestamp,"
                                  " ingested_at timestamp, status string, num_free int, num_occupied int, capacity int")
    readings, _ = occupancy.clean_batch(batch, spark.createDataFrame([("s",)], "source_id string"))
    row = readings.first().asDict(recursive=True)
    assert row.pop("landed") == {"num_free": None, "num_occupied": 3, "status": " OPEN "}
    assert (row["status"], row["num_free"], row["num_occupied"]) == ("open", 7, 3)
