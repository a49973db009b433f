"""Jobs over archived occupancy web pages: statuses, readings, records,
cell folding, label pivots, preferred links, detail pages and addresses.

The Python step only parses markup (``feedforge.sources.html``); headers are
matched, values typed, statuses derived and rows joined in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.numbers import parse_decimal, parse_int
from feedforge.functions.text import legacy_id, utrim
from feedforge.operators.cleaning import complete_counts, derive_status as status_from_rules
from feedforge.operators.nearby import distance, valid_position
from feedforge.plans.feeds import _utc_time, fetches_of
from feedforge.sources.html import html_page_text, html_records, html_table_rows, text_blocks
from feedforge.sources.payloads import PAYLOAD_COLUMNS, decoded_text
from feedforge.sources.tables import read_table, spread

# Header words of occupancy tables and the field each column feeds.
TABLE_HEADERS = {"name": "Name", "capacity": "Kapazität", "free": "Frei", "status": "Status", "info": "Info"}


def table_rows_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of every page's tables with each field taken from the column
    its header names; the header row is found per page (a window over one
    page only)."""
    rows = html_table_rows(fetches_of(spark, tables_dir, "html"))
    header = F.first(F.when(F.col("is_header"), F.col("cells")), ignorenulls=True).over(
        Window.partitionBy("payload_id"))
    rows = rows.withColumn("__header", header).filter(~F.col("is_header") & (F.size("cells") > 0))
    fields = {k: F.get(F.col("cells"), (F.array_position("__header", v) - 1).cast("int"))
              for k, v in TABLE_HEADERS.items()}
    return rows.withColumns(fields).drop("__header")


def page_status(label: Column, row_class: Column, free: Column) -> Column:
    """Reading status from ordered rules: a closed row class, then the label
    (closed, error and open words), then a missing free count, else unknown."""
    low = F.lower(utrim(label))
    classes = F.coalesce(row_class, F.lit(""))
    return status_from_rules([
        (classes.contains("closed"), "closed"),
        (low.isin("closed", "geschlossen"), "closed"),
        (low.isin("störung", "stoerung", "error", "offline"), "error"),
        (free.isNull(), "nodata"),
        (low.isin("open", "offen", "frei"), "open"),
        (low == "nodata", "nodata"),
    ], default="unknown")


def derive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table row's status from its label, row class and free count."""
    rows = table_rows_with_header(spark, tables_dir)
    free = parse_int(F.col("free"))
    return rows.select("payload_id", "source_id", "pos", "name", F.col("status").alias("label"), "row_class",
                       free.alias("num_free"),
                       page_status(F.col("status"), F.col("row_class"), free).alias("status"))


def _absolute(link: Column, page_url: Column) -> Column:
    """A page-relative link made absolute against the page's origin."""
    # A regex, not parse_url: hosts with "_" are not valid URIs in Java.
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    return F.when(link.startswith("/"), F.concat(origin, link)).otherwise(link)


def import_html_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and lot details from archived occupancy pages: names, counts
    and addresses from the table, statuses from labels and row classes,
    detail links made absolute, and the page's ``Stand:`` time (written in
    UTC on these pages) as the reading time."""
    rows = table_rows_with_header(spark, tables_dir)
    pages = fetches_of(spark, tables_dir, "html").select("payload_id", "url")
    stand = html_page_text(fetches_of(spark, tables_dir, "html")).select(
        "payload_id", F.regexp_extract("text", r"(?m)^Stand:\s*(.+)$", 1).alias("__stand"))
    stand = _utc_time(stand, F.col("__stand"), "lot_timestamp").drop("__stand")
    free, cap = parse_int(F.col("free")), parse_int(F.col("capacity"))
    out = rows.join(pages, "payload_id").join(stand, "payload_id", "left").select(
        "payload_id", "source_id", "pos", legacy_id(F.col("source_id"), F.col("name")).alias("id"), "name",
        page_status(F.col("status"), F.col("row_class"), free).alias("status"),
        free.alias("num_free"), F.lit(None).cast("int").alias("num_occupied"), cap.alias("capacity"),
        F.col("info").alias("address"), _absolute(F.col("link"), F.col("url")).alias("public_url"),
        "lot_timestamp")
    return complete_counts(out)


# Record spec of the occupancy tables: each table row with cells is a record.
ROW_RECORD_FIELDS = {"name": ("td", 0, "text"), "capacity": ("td", 1, "text"), "free": ("td", 2, "text"),
                     "label": ("td", 3, "text"), "address": ("td", 5, "text"), "link": ("a", 0, "href"),
                     "row_class": ("", 0, "class")}


def extract_html_records(spark: SparkSession, tables_dir: str, record: str = "tr",
                         fields: dict | None = None, page_prefixes: dict | None = None) -> DataFrame:
    """Repeated page elements as records by a selector spec; page-level
    values (the ``Stand:`` line by default) are copied to every record."""
    fields = fields or ROW_RECORD_FIELDS
    page_prefixes = page_prefixes if page_prefixes is not None else {"stand": "Stand:"}
    recs = html_records(fetches_of(spark, tables_dir, "html"), record, fields, page_prefixes)
    names = list(fields) + list(page_prefixes)
    recs = recs.select("payload_id", "source_id", "pos", *[F.col("fields")[n].alias(n) for n in names])
    # Rows without any cell (header rows) are not records.
    return recs.filter(F.col("name").isNotNull()) if "name" in fields else recs


def fold_cells(spark: SparkSession, tables_dir: str, width: int = 6) -> DataFrame:
    """A page's data cells as one flat run, cut into records of ``width``
    cells; an incomplete tail is dropped."""
    from feedforge.operators.ordered import fold_cells as fold

    rows = html_table_rows(fetches_of(spark, tables_dir, "html")).filter(~F.col("is_header"))
    cells = rows.select("payload_id", "source_id", "pos", F.posexplode("cells").alias("__i", "cell"))
    flat = cells.withColumn("__flat", (F.row_number().over(
        Window.partitionBy("payload_id").orderBy("pos", "__i")) - 1).cast("int"))
    return fold(flat, ["payload_id", "source_id"], "__flat", "cell", width)


def pivot_labels(spark: SparkSession, tables_dir: str, labels=("Stand", "Kapazität", "Frei", "Adresse")) -> DataFrame:
    """One record per page from its ``Label: value`` lines and two-cell
    label/value table rows; the last value of a label wins."""
    from feedforge.operators.aggregation import pivot_last

    text = html_page_text(fetches_of(spark, tables_dir, "html"))
    lines = text.select("payload_id", "source_id", F.posexplode(F.split("text", "\n")).alias("__n", "line"))
    pairs = lines.filter(F.col("line").contains(":")).select(
        "payload_id", "source_id", F.lit(0).alias("__part"), F.col("__n").alias("__order"),
        utrim(F.substring_index("line", ":", 1)).alias("label"),
        utrim(F.expr("substring(line, instr(line, ':') + 1)")).alias("value"))
    rows = html_table_rows(fetches_of(spark, tables_dir, "html")).filter(F.size("cells") == 2).select(
        "payload_id", "source_id", F.lit(1).alias("__part"), F.col("pos").alias("__order"),
        utrim(F.regexp_replace(F.get("cells", 0), ":$", "")).alias("label"), F.get("cells", 1).alias("value"))
    wide = pivot_last(pairs.unionByName(rows), ["payload_id", "source_id"], "label", "value", ["__part", "__order"], labels)
    out = wide.select("payload_id", "source_id", *[F.col(lab).alias(lab.lower().replace("ä", "ae"))
                                                    for lab in labels])
    out = _utc_time(out, F.col("stand"), "stand_at")
    return out.withColumns({"kapazitaet": parse_int(F.col("kapazitaet")), "frei": parse_int(F.col("frei"))})


def pick_preferred(spark: SparkSession, tables_dir: str, pattern: str = r"/lots/") -> DataFrame:
    """Per table row, the first link matching ``pattern`` (the lot's detail
    page); a row without one is an error."""
    rows = html_table_rows(fetches_of(spark, tables_dir, "html")).filter(~F.col("is_header"))
    pick = F.get(F.filter("links", lambda l: l.rlike(pattern)), 0)
    return rows.select("payload_id", "source_id", "pos", F.get("cells", 0).alias("name"),
                       pick.alias("link"), F.when(pick.isNull(), F.lit("no_matching_link")).alias("error"))


def lot_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lot's own page says: ``name``, ``capacity``, ``address``, ``latitude`` and
    ``longitude``, of which ``supplied`` lists those it has a place for; empty texts, unreadable
    numbers and impossible positions are null."""
    pages = read_table(spark, tables_dir, "detail_pages", PAYLOAD_COLUMNS)
    pages = spread(pages, "payload_id").withColumn("blocks", text_blocks(decoded_text(F.col("content"))))
    text = lambda column: F.when(utrim(column) != "", utrim(column))

    def beside(label: str) -> Column:
        place = F.array_position("blocks", label).cast("int")
        return F.when(place > 0, text(F.get("blocks", place)))

    labels = {"capacity": "Anzahl", "address": "Adresse", "latitude": "Breitengrad", "longitude": "Längengrad"}
    supplied = F.array_compact(F.array(*[F.when(F.array_contains("blocks", label), F.lit(field)) for field, label in labels.items()]))
    found = pages.select("payload_id", "source_id", "crawl_id", "fetched_at", "url", supplied.alias("supplied"), text(F.get("blocks", F.lit(0))).alias("name"),
                         parse_int(beside(labels["capacity"])).alias("capacity"), beside(labels["address"]).alias("address"),
                         *[parse_decimal(beside(labels[c])).alias(c) for c in ("latitude", "longitude")])
    known = valid_position(F.col("latitude"), F.col("longitude"))
    return found.withColumns({c: F.when(known, F.col(c)) for c in ("latitude", "longitude")})


def join_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed lots with address, capacity and position from each lot's own detail page,
    matched by crawl and resolved link.  Lots whose page was not fetched keep nulls."""
    listing = table_rows_with_header(spark, tables_dir).filter(F.col("link").isNotNull())
    pages = fetches_of(spark, tables_dir, "html").select("payload_id", "crawl_id", "url")
    secure = lambda url: F.regexp_replace(url, "^http:", "https:").alias("detail_url")
    listing = listing.join(pages, "payload_id").select("payload_id", "crawl_id", "source_id", "pos", "name", secure(_absolute(F.col("link"), F.col("url"))))
    values = ("address", "capacity", "latitude", "longitude")
    # A page fetched twice in a crawl counts once, as last fetched.
    details = (lot_details(spark, tables_dir).groupBy("crawl_id", secure(F.col("url")))
               .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "payload_id")).alias("d")))
    return listing.join(details, ["crawl_id", "detail_url"], "left").select(
        "payload_id", "source_id", "pos", "name", "detail_url", *[f"d.{v}" for v in values])


def find_outdated_lots(spark: SparkSession, tables_dir: str, metres: float = 50) -> DataFrame:
    """Catalog lots whose own page now gives another capacity, address or position.

    A page belongs to the lot of its source and name; names and IDs that a source lists twice
    are ambiguous and left out.  Each lot's newest page counts, and what it lacks is no
    difference.  ``changed`` lists what differs.
    """
    text = lambda name: F.when(F.trim(name) != "", F.trim(name))
    known = valid_position(F.col("latitude"), F.col("longitude"))
    lots = read_table(spark, tables_dir, "lot_catalog", ["source_id", "lot_id", "name", "capacity", "address", "latitude", "longitude"]).select(
        "source_id", "lot_id", text("name").alias("name"), F.struct(
            "capacity", text("address").alias("address"), F.when(known, F.col("latitude")).alias("latitude"),
            F.when(known, F.col("longitude")).alias("longitude")).alias("old"))
    once = lots
    for key in ("name", "lot_id"):
        repeated = lots.groupBy("source_id", key).count().filter("count > 1").select("source_id", key)
        once = once.join(repeated, ["source_id", key], "left_anti")
    values = ("payload_id", "capacity", "address", "latitude", "longitude")
    newest = (lot_details(spark, tables_dir).groupBy("source_id", "name")
              .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "payload_id")).alias("new")))
    both = once.join(newest, ["source_id", "name"])
    other = lambda f: F.col(f"new.{f}").isNotNull() & ~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}"))
    moved = F.coalesce(distance(*[F.col(f"{side}.{c}") for side in ("old", "new") for c in ("latitude", "longitude")]) > metres, F.lit(True))
    changed = F.concat_ws(",", F.when(other("capacity"), "capacity"), F.when(other("address"), "address"),
                          F.when(F.col("new.latitude").isNotNull() & moved, "position"))
    return both.withColumn("changed", changed).filter("changed <> ''").select(
        "source_id", "lot_id", "new.payload_id", "changed", *[f"new.{v}" for v in values[1:]])


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses composed from each feed's parts: CSV street fields (line
    breaks joined), the address part of RSS titles, GeoJSON properties and
    the info column of web tables, with prefixes removed and URL-encoded
    text decoded."""
    from feedforge.operators.cleaning import normalize_address
    from feedforge.plans import feeds

    csv, _ = feeds.csv_sites(spark, tables_dir)
    rss, _ = feeds.rss_items(spark, tables_dir)
    geo, _ = feeds.geojson_lots(spark, tables_dir)
    web = table_rows_with_header(spark, tables_dir)
    raw = (csv.select("payload_id", "source_id", "pos", F.lit("csv").alias("kind"), F.col("address").alias("raw"))
           .unionByName(rss.select("payload_id", "source_id", "pos", F.lit("rss").alias("kind"),
                                   F.expr("CASE WHEN instr(item.title, ' / ') > 0 THEN substring(item.title, instr(item.title, ' / ') + 3) END").alias("raw")))
           .unionByName(geo.select("payload_id", "source_id", "pos", F.lit("geojson").alias("kind"),
                                   F.col("address").alias("raw")))
           .unionByName(web.select("payload_id", "source_id", "pos", F.lit("html").alias("kind"),
                                   F.col("info").alias("raw"))))
    return raw.withColumn("address", normalize_address([F.col("raw")]))
