"""The archive of fetched payloads: format decision, decoding, rejects.

Everything here is a narrow projection over the ``fetches`` table; the
format filter of each reader reaches the Parquet scan, so a reader only
loads the bodies of its own format.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import vocab

PAYLOAD_COLUMNS = ("payload_id", "source_id", "crawl_id", "fetched_at", "url", "format", "content")


# Documents parsed at once.
PART_DOCUMENTS = 100


def parts(batches: Iterator[pd.DataFrame | pd.Series]) -> Iterator[pd.DataFrame | pd.Series]:
    """Batches cut into a few documents each: what is read from documents takes many times
    their own room in memory."""
    for batch in batches:
        for first in range(0, len(batch), PART_DOCUMENTS):
            yield batch.iloc[first:first + PART_DOCUMENTS]


def utf8_text(content: Column) -> Column:
    """The body as UTF-8 text, null when it is not valid UTF-8."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def decoded_text(content: Column) -> Column:
    """The body as UTF-8, or as Latin-1 when it is not valid UTF-8."""
    return F.coalesce(utf8_text(content), F.decode(content, "ISO-8859-1"))


def strip_comment_lines(text: Column) -> Column:
    """Remove lines starting with ``#``."""
    return F.regexp_replace(text, r"(?m)^#[^\n]*(\n|$)", "")


def payload_kind(fmt: Column) -> Column:
    return F.when(fmt.isin(*vocab.PAYLOAD_KINDS), fmt)


_END = "feedforge-end-of-body"


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the text as one JSON value (Variant); null when it is anything else.

    The parser stops after the first value, so the text is read as the first item of a list
    whose second one marks its end.  The list has a projection of its own, which keeps Spark
    from parsing the text once for each use.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END}"]')))
    ends = F.try_variant_get("__listed", "$[1]", "string") == _END
    return (df.withColumn("__listed", listed)
            .withColumn(name, F.when(ends, F.try_variant_get("__listed", "$[0]", "variant"))).drop("__listed"))


def scan_payloads(fetches: DataFrame) -> DataFrame:
    """Decide each payload's kind, decode its text and judge whether a reader
    can use it.  Adds kind, n_bytes, ok, reason and text."""
    kind = payload_kind(F.col("format"))
    text = F.when(kind.isNull() | (kind != "xlsx"), utf8_text(F.col("content")))
    out = fetches.withColumns({"kind": kind, "n_bytes": F.length("content").cast("int"), "text": text})
    is_json = F.col("kind").isin("json", "geojson")
    out = with_json(out, F.when(is_json, strip_comment_lines(decoded_text(F.col("content")))), "__body")
    bad_json = is_json & F.col("__body").isNull()
    reason = (F.when(F.col("kind").isNull(), F.lit("unknown_format"))
              .when(F.col("n_bytes") == 0, F.lit("empty"))
              .when(bad_json, F.lit("invalid_json")))
    return out.withColumns({"ok": reason.isNull(), "reason": reason}).drop("__body")
