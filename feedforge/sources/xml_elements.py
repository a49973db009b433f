"""XML documents read by element name, wherever the elements stand.

Registers of the same kind nest their elements differently, so each element of the wanted
names becomes a row with all values below it.  Namespaces are dropped; typing and choosing
stay in Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.sources.payloads import decoded_text, parts

FOUND = "array<struct<name: string, root: string, time: string, values: array<struct<path: string, value: string>>>>"


def _local(name: str) -> str:
    return name.rpartition("}")[2]


def _values(element: ET.Element) -> list[tuple[str, str | None]]:
    """(path, text) of all leaves and attributes below an element, in document order."""
    found, waiting = [], [(element, "")]
    while waiting:
        node, path = waiting.pop()
        found.extend((f"{path}@{_local(name)}", value) for name, value in node.attrib.items())
        if len(node):
            waiting.extend((child, f"{path}/{_local(child.tag)}".lstrip("/")) for child in reversed(node))
        elif path:
            found.append((path, (node.text or "").strip() or None))
    return found


def find_elements(text: str, names: frozenset[str], time: str | None) -> list[tuple] | None:
    """Elements of the given names with the document's root and its first ``time`` element;
    None for a malformed document."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    stated = next((e.text for e in root.iter() if time and _local(e.tag) == time), None)
    return [(_local(e.tag), _local(root.tag), stated, _values(e)) for e in root.iter() if _local(e.tag) in names]


def xml_elements(payloads: DataFrame, names, time: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(elements, rejects): a row for each element with ``pos`` (its place among them),
    ``name``, ``root``, ``time`` and ``values``; malformed and empty documents are rejected."""
    wanted = frozenset(names)

    @F.pandas_udf(FOUND)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts(batches):
            yield texts.map(lambda text: find_elements(text or "", wanted, time))

    columns = [c for c in payloads.columns if c != "content"]
    # Else Spark would parse each document once more, to see whether it has any elements at all.
    once = run.asNondeterministic()
    parsed = payloads.select(*columns, once(decoded_text(F.col("content"))).alias("found"))
    rejects = parsed.filter("found IS NULL").select("payload_id", "source_id", F.lit("malformed_xml").alias("reason"))
    rows = parsed.select(*columns, F.posexplode("found").alias("pos", "e")).select(*columns, "pos", "e.*")
    return rows, rejects


def values_of(*paths: str) -> Column:
    """All values whose path ends in one of ``paths``, in document order."""
    ends = lambda v: [(v["path"] == p) | F.endswith(v["path"], F.lit(f"/{p}")) | (F.endswith(v["path"], F.lit(p)) if p[0] == "@" else F.lit(False))
                      for p in paths]
    return F.transform(F.filter("values", lambda v: F.greatest(*ends(v), F.lit(False))), lambda v: v["value"])


def value_of(*paths: str) -> Column:
    """The first of ``values_of``, null if there is none."""
    return F.get(values_of(*paths), 0)
