"""Streaming upsert of the latest realtime record per lot.

Each micro-batch reduces its records to one winner per (source_id, uid)
with a per-key count, then merges into a versioned state table: the newer
record (time, then payload ID, then free count) wins and counts add up.
The state version is the batch ID, so a batch replayed after a restart is
recognized and skipped instead of being counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.streaming.state import latest_version, stream_folder, merge_latest, read_version, write_version

KEYS = ("source_id", "uid")
VALUES = ("realtime_data_updated_at", "payload_id", "realtime_opening_status", "realtime_capacity",
          "realtime_free_capacity")
STATE_COLUMNS = KEYS + VALUES + ("n_records",)


def batch_winners(batch: DataFrame) -> DataFrame:
    valid = batch.filter(F.col("uid").isNotNull() & F.col("realtime_data_updated_at").isNotNull())
    order = F.struct("realtime_data_updated_at", "payload_id", "realtime_free_capacity",
                     "realtime_capacity", "realtime_opening_status")
    best = valid.groupBy(*KEYS).agg(
        F.max_by(F.struct(*VALUES), order).alias("__r"),
        F.max(order).alias("__order"),
        F.count(F.lit(1)).alias("n_records"))
    return best.select(*KEYS, "__r.*", "__order", "n_records")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    current = latest_version(spark, state_root)
    if current is not None and current >= batch_id:
        return  # already applied before a restart
    state = read_version(spark, state_root, current) if current is not None else None
    merged = merge_latest(state, batch_winners(batch), KEYS, "__order", "n_records")
    write_version(merged, state_root, batch_id)


def start_latest_status(spark: SparkSession, source_path: str, schema: T.StructType, state_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    reader = spark.readStream.schema(schema)
    source_path, glob = stream_folder(spark, source_path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_path).writeStream
              .foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    v = latest_version(spark, state_root)
    if v is None:
        schema = "source_id string, uid string, realtime_data_updated_at timestamp, payload_id string, " \
                 "realtime_opening_status string, realtime_capacity int, realtime_free_capacity int, " \
                 "n_records bigint"
        return spark.createDataFrame([], schema)
    return read_version(spark, state_root, v).select(*STATE_COLUMNS)
