"""Running a user's extractor over an archive of payloads.

The extractor is a plain Python function ``fn(payload) -> iterable of dicts``
where ``payload`` is a dict with payload_id, source_id, url, format and
content (bytes).  It runs on the executors in Arrow batches; an exception
turns that payload into one reject row instead of failing the task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_extractor(payloads: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Rows the extractor yields, with ``pos`` (0-based per payload) and
    ``error`` (null for rows; the exception text for a rejected payload)."""
    fields = [f.name for f in schema.fields]
    out_schema = T.StructType([T.StructField("payload_id", T.StringType()), T.StructField("source_id", T.StringType()),
                               T.StructField("pos", T.IntegerType()), *schema.fields,
                               T.StructField("error", T.StringType())])
    cols = ["payload_id", "source_id", "url", "format", "content"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf[cols].to_dict("records"):
                try:
                    rows = list(fn(rec))
                except Exception as e:  # the payload is rejected with the reason
                    out.append({"payload_id": rec["payload_id"], "source_id": rec["source_id"], "pos": None,
                                **{f: None for f in fields}, "error": f"{type(e).__name__}: {e}"})
                    continue
                for pos, row in enumerate(rows):
                    out.append({"payload_id": rec["payload_id"], "source_id": rec["source_id"], "pos": pos,
                                **{f: row.get(f) for f in fields}, "error": None})
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])
    return payloads.select(*cols).mapInPandas(run, out_schema)
