"""Workbooks (xlsx) to raw cell rows.

Spark has no Excel source, so each workbook is opened on the executors with
the standard library (``zipfile`` and ``xml.etree``) inside ``mapInPandas``.
The Python step emits the header row and every later row as arrays of cell
texts; finding columns by header, skipping rows and rejecting workbooks
happen in Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import Decimal
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from feedforge.sources.payloads import parts

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    n = 0
    for ch in letters.group(0) if letters else "":
        n = n * 26 + ord(ch) - 64
    return n - 1


def number_text(v: str) -> str:
    """A stored number in its shortest decimal form (54, not 54.0)."""
    number = Decimal(v)
    if number != number.to_integral_value():
        number = Decimal(repr(float(v)))  # drops the digits that only binary rounding adds
    return format(number.normalize() + 0, "f")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet not found")


def read_sheet(data: bytes):
    """Rows of the first sheet as (row_num, [cell text or None, ...])."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows, number = [], 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        place = -1
        number = int(row.get("r") or number + 1)  # without a reference, the next row or cell
        for c in row.findall("m:c", _NS):
            place = _col_index(c.get("r")) if c.get("r") else place + 1
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s":
                text = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind in ("str", "e"):
                text = v.text if v is not None else None
            elif kind == "b":
                text = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
            else:
                text = number_text(v.text) if v is not None and v.text else None
            cells[place] = text if text != "" else None
        width = max(cells) + 1 if cells else 0
        rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


SHEET_ROWS_SCHEMA = ("payload_id string, source_id string, row_num int, header array<string>, "
                     "cells array<string>, error string")


def workbook_rows(payloads: DataFrame) -> DataFrame:
    """Every row after the header of each workbook's first sheet, with the
    header cells attached; an unreadable workbook yields one row holding
    ``error``."""
    def run(batches):
        for pdf in parts(batches):
            out = []
            for pid, sid, data in zip(pdf["payload_id"], pdf["source_id"], pdf["content"]):
                try:
                    rows = read_sheet(bytes(data))
                except Exception as e:  # a corrupt workbook becomes a reject, not a failed task
                    out.append((pid, sid, None, None, None, f"unreadable workbook: {type(e).__name__}"))
                    continue
                header = next((cells for num, cells in rows if num == 1), [])
                out.extend((pid, sid, num, header, cells, None) for num, cells in rows if num > 1)
                if not any(num > 1 for num, _ in rows):
                    out.append((pid, sid, None, header, None, None))
            yield pd.DataFrame(out, columns=["payload_id", "source_id", "row_num", "header", "cells", "error"])
    return payloads.select("payload_id", "source_id", "content").mapInPandas(run, SHEET_ROWS_SCHEMA)
