"""Streaming ingestion of readings as they land.

Each micro-batch drops rows of unknown sources, keeps the first-landed row of each reading,
cleans it and appends it.  A reading may land again in a later batch, or an earlier landing
may arrive late, so the first landing of all is chosen when the table is read; the result
does not depend on how rows are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.operators.cleaning import complete_counts, normalize_status
from feedforge.streaming.commits import append_batch, committed, start_stream

KEY = ("payload_id", "pos", "lot_id")
OUTPUT_COLUMNS = ("payload_id", "pos", "source_id", "lot_id", "fetched_at", "ingested_at", "status",
                  "num_free", "num_occupied", "capacity")
# The values as landed; of rows that land at the same time the least counts, nulls first.
LANDING = ("ingested_at", "num_free", "num_occupied", "capacity", "status", "source_id", "fetched_at")
# Those that cleaning changes; the table keeps them beside the clean ones.
CHANGED = ("num_free", "num_occupied", "status")
READINGS = ("payload_id string, pos int, source_id string, lot_id string, fetched_at timestamp, ingested_at timestamp,"
            " status string, num_free int, num_occupied int, capacity int,"
            " landed struct<num_free: int, num_occupied: int, status: string>")


def first_landed(rows: DataFrame) -> DataFrame:
    """Each reading's values as they first landed."""
    return rows.groupBy(*KEY).agg(F.min(F.struct(*LANDING)).alias("r")).select(*KEY, "r.*")


def clean(rows: DataFrame) -> DataFrame:
    return complete_counts(rows.withColumn("status", normalize_status(F.col("status"))))


def clean_batch(batch: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, dropped) of one batch: clean first-landed readings, and rows of unknown sources."""
    sources = sources.select("source_id").distinct()
    dropped = batch.join(sources, "source_id", "left_anti").withColumn("reason", F.lit("unknown_source"))
    first = first_landed(batch.join(sources, "source_id", "left_semi"))
    return clean(first.withColumn("landed", F.struct(*CHANGED))).select(*OUTPUT_COLUMNS, "landed"), dropped


def process_batch(batch: DataFrame, batch_id: int, sources: DataFrame, root: str) -> None:
    readings, dropped = clean_batch(batch, sources)
    append_batch(batch.sparkSession, root, batch_id, {"readings": readings, "dropped": dropped})


def start_ingest(spark: SparkSession, source_path: str, schema: T.StructType, sources: DataFrame, root: str, **options):
    """Start the ingestion stream; returns the StreamingQuery.  ``root`` holds the tables,
    the commit log and the stream's checkpoint, which belong together."""
    return start_stream(spark, source_path, schema, f"{root}/checkpoint",
                        lambda batch, batch_id: process_batch(batch, batch_id, sources, root), **options)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per reading, from its first landing so far."""
    rows = committed(spark, root, "readings", READINGS)
    return clean(first_landed(rows.select(*[c for c in OUTPUT_COLUMNS if c not in CHANGED], "landed.*"))).select(*OUTPUT_COLUMNS)
