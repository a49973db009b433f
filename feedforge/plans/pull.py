"""Pull-converter jobs over JSON and XML inventories: contract checks,
conversion to sites and realtime records, routing, hierarchy expansion and
user extractors."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.operators.contract import validate_contract as check_contract
from feedforge.plans.feeds import _utc_time, fetches_of, keyed_sites
from feedforge.sources.json_feeds import keyed_records, parse_body, records_at, vget

# Contract of keyed JSON inventory records: (path, JSON kind, required, (min, max)).
KEYED_SITE_CONTRACT = (
    ("$.objekt", "object", True),
    ("$.objekt.name", "string", True),
    ("$.objekt.typ", "string", True),
    ("$.stellplaetze", "integer", True, (0, None)),
    ("$.position", "object", False),
    ("$.position.lat", "number", False, (40, 60)),
    ("$.position.lon", "number", False, (5, 16)),
    ("$.dynamisch", "object", False),
    ("$.dynamisch.kurzparker_frei", "integer", False, (0, None)),
    ("$.dynamisch.zeit", "string", False),
)

# Contract of flat JSON occupancy records.
FLAT_LOT_CONTRACT = (
    ("$.id", "string", True),
    ("$.name", "string", False),
    ("$.total", "integer", False, (0, None)),
    ("$.state", "string", True),
    ("$.time", "string", False),
)


def _keyed(spark, tables_dir):
    rows, _ = keyed_records(parse_body(fetches_of(spark, tables_dir, "json")), "objekt", "rec")
    return rows


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken contract rule of the raw records of keyed and flat JSON
    payloads: payload, record, path and reason."""
    keyed = check_contract(_keyed(spark, tables_dir), "rec", KEYED_SITE_CONTRACT,
                           ["payload_id", "source_id", F.col("key").alias("record")])
    flat_rows, _ = records_at(parse_body(fetches_of(spark, tables_dir, "json")), "$.data.lots")
    flat = check_contract(flat_rows, "item", FLAT_LOT_CONTRACT,
                          ["payload_id", "source_id", F.col("pos").cast("string").alias("record")])
    return keyed.unionByName(flat)


def pull_convert_sites(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed inventories through the pull converter: records breaking the
    contract are rejected, the rest mapped to static sites and realtime
    records and printed as JSON documents (nulls dropped, times with Z)."""
    from feedforge.operators.export import record_documents, write_partitioned_text

    failures = check_contract(_keyed(spark, tables_dir), "rec", KEYED_SITE_CONTRACT,
                              ["payload_id", "source_id", F.col("key").alias("uid")])
    sites, realtime, unmapped = keyed_sites(spark, tables_dir)
    bad = failures.select("payload_id", "uid").unionByName(unmapped.select("payload_id", "uid")).distinct()
    sites = sites.join(bad, ["payload_id", "uid"], "left_anti")
    realtime = realtime.join(bad, ["payload_id", "uid"], "left_anti").filter(
        F.col("realtime_data_updated_at").isNotNull())
    site_docs = record_documents(sites.drop("realtime_free_capacity", "realtime_data_updated_at"),
                                 exclude=("payload_id", "source_id")).select(
        "payload_id", "source_id", "uid", F.lit("static").alias("kind"), "doc")
    rt_docs = record_documents(realtime, exclude=("payload_id", "source_id"),
                               time_columns=("realtime_data_updated_at",)).select(
        "payload_id", "source_id", "uid", F.lit("realtime").alias("kind"), "doc")
    docs = site_docs.unionByName(rt_docs)
    if out_dir:
        write_partitioned_text(docs, f"{out_dir}/documents", "source_id")
        failures.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return docs


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of mixed feeds routed to ``static`` or ``realtime``: keyed
    inventory records are static when their static part is valid and also
    realtime when they carry live data; DATEX II status elements are
    realtime; flat occupancy records are realtime."""
    from feedforge.plans.feeds import datex_status, json_readings

    keyed = _keyed(spark, tables_dir)
    static_ok = (vget(F.col("rec"), "$.objekt.name").isNotNull() & vget(F.col("rec"), "$.objekt.typ").isNotNull())
    live = vget(F.col("rec"), "$.dynamisch", "variant").isNotNull()
    routes = F.array_compact(F.array(F.when(static_ok, F.lit("static")), F.when(static_ok & live, F.lit("realtime"))))
    keyed_routes = keyed.select("payload_id", "source_id", F.col("key").alias("record"),
                                F.explode(routes).alias("route"))
    datex, _ = datex_status(spark, tables_dir)
    flat, _ = json_readings(spark, tables_dir)
    return (keyed_routes
            .unionByName(datex.select("payload_id", "source_id", F.col("id").alias("record"),
                                      F.lit("realtime").alias("route")))
            .unionByName(flat.select("payload_id", "source_id", F.col("id").alias("record"),
                                     F.lit("realtime").alias("route"))))


def expand_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged crawls (parents) expanded to their items (children).  A crawl
    whose pages disagree on the announced total, announce a negative total
    or repeat an offset is invalid: it yields one error row and no children."""
    bodies = parse_body(fetches_of(spark, tables_dir, "json")).filter(
        vget(F.col("body"), "$.items", "array<variant>").isNotNull()
        & vget(F.col("body"), "$.totalCount", "variant").isNotNull())
    pages = bodies.withColumns({"__total": vget(F.col("body"), "$.totalCount", "int"),
                                "__offset": vget(F.col("body"), "$.offset", "int")})
    parents = pages.groupBy("crawl_id", "source_id").agg(
        F.min("__total").alias("__lo"), F.max("__total").alias("__hi"),
        F.count(F.lit(1)).alias("__pages"), F.count_distinct("__offset").alias("__offsets"))
    reason = (F.when(F.col("__lo").isNull() | (F.col("__lo") < 0), F.lit("bad_total"))
              .when(F.col("__lo") != F.col("__hi"), F.lit("totals_disagree"))
              .when(F.col("__offsets") != F.col("__pages"), F.lit("repeated_offset")))
    parents = parents.withColumn("error", reason)
    items, _ = records_at(pages, "$.items")
    children = items.select("crawl_id", F.try_add("__offset", "pos").cast("int").alias("pos"),
                            vget(F.col("item"), "$.id").alias("id"),
                            vget(F.col("item"), "$.capacity", "int").alias("capacity"))
    good = parents.filter(F.col("error").isNull()).select("crawl_id", "source_id")
    expanded = children.join(good, "crawl_id").withColumn("error", F.lit(None).cast("string"))
    errors = parents.filter(F.col("error").isNotNull()).select(
        "crawl_id", "source_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("int").alias("capacity"), "error")
    return expanded.select("crawl_id", "source_id", "pos", "id", "capacity", "error").unionByName(errors)


# ------------------------------------------------------------ user extractors

EXTRACTED_READING = T.StructType([T.StructField("id", T.StringType()), T.StructField("num_free", T.IntegerType()),
                                  T.StructField("capacity", T.IntegerType()), T.StructField("status", T.StringType())])


def flat_json_extractor(payload: dict):
    """An extractor as a user writes one: readings from a flat JSON body.
    Raises on bodies it does not understand."""
    body = json.loads(payload["content"].decode("utf-8"))
    for lot in body["data"]["lots"]:
        free = lot.get("free")
        yield {"id": lot["id"], "num_free": int(free) if str(free).lstrip("-").isdigit() else None,
               "capacity": lot.get("total") if isinstance(lot.get("total"), int) else None,
               "status": str(lot.get("state", "")).strip().lower() or None}


def apply_extractor(spark: SparkSession, tables_dir: str, fn=flat_json_extractor,
                    schema: T.StructType = EXTRACTED_READING, kind: str | None = None) -> DataFrame:
    """Run an extractor function over every archived payload, or those of ``kind``;
    a payload whose extraction raises becomes one row with ``error`` set."""
    from feedforge.operators.extract import apply_extractor as run

    return run(fetches_of(spark, tables_dir, kind), fn, schema)
