"""Where jobs keep state and intermediate tables.

State lives below the session's ``spark.checkpoint.dir``, the folder the
cluster shares for checkpoints.  When the setting is missing (a local run)
a folder under the session's warehouse directory is used and set as the
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = os.path.join(warehouse.replace("file:", ""), "feedforge-checkpoints")
        spark.conf.set(_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written to the shared checkpoint folder (a reliable
    checkpoint, which keeps the plan's partitioning), so a job that reads
    them from several branches, or retries after losing an executor, does
    not recompute the plan that produced them.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


# Bumped whenever a job's state layout changes, so new code never merges
# into state written in an older layout.
STATE_FORMAT = 4


def state_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """Folder for ``job``'s state over the input folder ``inputs``: state of
    different inputs never mixes."""
    tag = re.sub(r"[^A-Za-z0-9]+", "-", os.path.basename(os.path.normpath(inputs))).strip("-")
    digest = hashlib.sha1(os.path.abspath(inputs).encode()).hexdigest()[:10]
    return os.path.join(shared_root(spark), "feedforge-state", f"{tag}-{digest}", f"{job}-f{STATE_FORMAT}")
