"""Export operators: JSON documents built by Spark and written by Spark.

Documents are assembled with ``to_json`` over structs and arrays, never by
string concatenation in Python.  Nested documents are bounded by their
natural unit (one fetch, one source).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.times import utc_iso

KEEP_NULLS = {"ignoreNullFields": "false"}

GEOJSON_PROPERTIES = ("id", "name", "type", "public_url", "source_url", "address", "capacity",
                      "has_live_capacity")


def geojson_feature(id_col="id", lon="longitude", lat="latitude") -> Column:
    """A GeoJSON Feature struct; no geometry when either coordinate is null."""
    geometry = F.when(
        F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col(lon), F.col(lat)).alias("coordinates")))
    props = F.struct(*[F.col(c).alias(c) for c in GEOJSON_PROPERTIES])
    return F.struct(F.col(id_col).alias("__sort"), F.lit("Feature").alias("type"),
                    props.alias("properties"), geometry.alias("geometry"))


def geojson_collections(lots: DataFrame, group: str = "source_id") -> DataFrame:
    """One FeatureCollection document per ``group`` value, features sorted by
    ID in binary order.  Columns: group, n_features, doc.

    Features are range-partitioned by (group, ID), so a group with very many
    lots spans many tasks; each task renders and sorts its own run of
    features into one chunk of text.  Only the concatenation of a group's
    ready chunks, in ID order, happens once per group: the document itself is
    the one value that has to be whole.
    """
    feature = geojson_feature()
    rendered = lots.select(
        F.col(group), F.col("id").alias("__id"),
        F.to_json(feature.dropFields("__sort"), KEEP_NULLS).alias("__json"))
    chunks = (rendered.repartitionByRange(F.col(group), F.col("__id"))
              .groupBy(group, F.spark_partition_id().alias("__part"))
              .agg(F.array_sort(F.collect_list(F.struct("__id", "__json"))).alias("__run"),
                   F.count(F.lit(1)).alias("__n"))
              .select(group, "__n",
                      F.col("__run")[0]["__id"].alias("__first"),
                      F.array_join(F.transform("__run", lambda f: f["__json"]), ",").alias("__text")))
    docs = chunks.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("__first", "__text"))).alias("__chunks"),
        F.sum("__n").alias("n_features"))
    body = F.array_join(F.transform("__chunks", lambda c: c["__text"]), ",")
    doc = F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}"))
    return docs.select(group, "n_features", doc.alias("doc"))


def record_documents(df: DataFrame, exclude=(), time_columns=()) -> DataFrame:
    """One JSON document per row holding the non-null columns other than
    ``exclude``; ``time_columns`` are written as UTC ISO text with ``Z``."""
    cols = [utc_iso(F.col(c)).alias(c) if c in time_columns else F.col(c)
            for c in df.columns if c not in exclude]
    return df.withColumn("doc", F.to_json(F.struct(*cols)))


def write_documents(docs: DataFrame, out_dir: str, name_col: str, doc_col: str = "doc",
                    extension: str = ".json") -> None:
    """Write each row's document to ``out_dir/<name><extension>``.

    Each task writes its own rows, so documents never pass through the
    driver; ``out_dir`` must be a folder every executor can reach.  A file is
    written under a temporary name first and then renamed, so a retried task
    leaves no partial file.  ``out_dir`` must be new or empty, so every file
    in it afterwards was written by this call.
    """
    if os.path.isdir(out_dir) and os.listdir(out_dir):
        raise FileExistsError(f"document folder is not empty: {out_dir}")
    os.makedirs(out_dir, exist_ok=True)

    def write_partition(rows):
        for row in rows:
            name = str(row[0]).replace(os.sep, "_")
            final = os.path.join(out_dir, name + extension)
            tmp = final + ".inprogress"
            with open(tmp, "w", encoding="utf-8") as fh:
                fh.write(row[1])
            os.replace(tmp, final)

    docs.select(name_col, doc_col).foreachPartition(write_partition)


def write_partitioned_text(docs: DataFrame, out_dir: str, partition_col: str,
                           doc_col: str = "doc") -> None:
    """Write documents as JSON lines, one folder per ``partition_col`` value."""
    docs.select(partition_col, doc_col).write.mode("errorifexists").partitionBy(partition_col).text(out_dir)
