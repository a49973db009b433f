"""Loading the named input tables of an import run.

A run directory holds one Parquet dataset per table (``feeds.parquet``,
``occupancy.parquet`` ...).  Readers select only the columns a job needs so
that column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feeds",
    "lot_catalog",
    "lot_aliases",
    "fetches",
    "occupancy",
    "status_records",
    "sheet_rows",
)

# Columns of the strict realtime record besides the identifying ones; each
# capacity kind has a total and a free column.
CAPACITY_KINDS = ("", "_disabled", "_woman", "_family", "_charging",
                  "_carsharing", "_truck", "_bus")
REALTIME_COUNT_COLUMNS = tuple(
    col for kind in CAPACITY_KINDS
    for col in (f"realtime_capacity{kind}", f"realtime_free_capacity{kind}"))


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below the run directory ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one named table; ``columns`` restricts the scan to those columns."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread CPU-bound per-row work over all cores.

    Parsing text costs far more than reading it, so a scan with fewer
    partitions than the cluster has cores (a few large files or row groups)
    is hash-partitioned by ``keys`` into twice as many partitions as cores;
    a scan that is already wide, as on a cluster, is left alone (no shuffle).
    The keys must not concentrate rows: a fetch (``payload_id``) is bounded.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2, *keys)
    return df
