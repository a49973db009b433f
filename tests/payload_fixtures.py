"""Small hand-written payload archives for the reader tests.  All names,
hosts and values are made up for the tests."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2024, 3, 4, 9, 0, 0, tzinfo=dt.timezone.utc)


def write_fetches(rows, folder=None):
    """rows: (payload_id, source_id, crawl_id, format, url, content bytes)."""
    folder = folder or tempfile.mkdtemp(prefix="payloads-")
    table = pa.table({
        "payload_id": [r[0] for r in rows],
        "source_id": [r[1] for r in rows],
        "crawl_id": [r[2] for r in rows],
        "fetched_at": pa.array([T0 + dt.timedelta(seconds=i) for i in range(len(rows))], pa.timestamp("us", "UTC")),
        "url": [r[4] for r in rows],
        "format": [r[3] for r in rows],
        "content": pa.array([r[5] for r in rows], pa.binary()),
    })
    pq.write_table(table, os.path.join(folder, "fetches.parquet"))
    return folder


def xlsx_bytes(rows):
    """A minimal workbook whose first sheet holds ``rows`` (lists of str, int,
    float or None), strings inline."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()
