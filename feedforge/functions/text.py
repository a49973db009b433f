"""String cleaning and ID building as Column expressions.

Everything here runs inside the JVM except the Unicode decomposition used by
``slug_id``, which Spark has no built-in for; that step is an Arrow-batched
pandas UDF that only does work for values holding non-ASCII characters.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python counts as white space (the non-breaking space
# included), derived from the rule rather than listed.
UNICODE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def utrim(col: Column) -> Column:
    """Trim Unicode white space from both ends, as ``str.strip()`` does;
    null stays null."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def nullif_empty(col: Column) -> Column:
    """The empty string becomes null."""
    return F.when(col != "", col)


def missing_token(col: Column, tokens=("", "-")) -> Column:
    """Trimmed cell, or null when it is null or one of the missing tokens."""
    trimmed = utrim(col)
    return F.when(~trimmed.isin(*tokens), trimmed)


# Umlaut spellings used by historical lot IDs, as (character, replacement).
LEGACY_REPLACEMENTS = (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"))
# Characters removed from historical lot IDs: space, tab, newline and - . , ' " / \ & ( )
LEGACY_DELETED = " \t\n-.,'\"/\\&()"


def legacy_id(prefix: Column, name: Column) -> Column:
    """Historical lot ID: prefix + name, lower-cased, umlauts spelled out,
    separators and punctuation deleted; other characters are kept."""
    out = F.lower(F.concat(prefix, name))
    for src, dst in LEGACY_REPLACEMENTS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, LEGACY_DELETED, "")


def _ascii_fold(values: pd.Series) -> pd.Series:
    def fold(v):
        if v is None or v.isascii():
            return v
        return unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    return values.map(fold)


ascii_fold = F.pandas_udf(_ascii_fold, T.StringType())
ascii_fold.__doc__ = "Unicode NFKD, then drop every non-ASCII character."

SLUG_MAX_LENGTH = 64


def slug_id(prefix: Column, name: Column) -> Column:
    """ASCII slug ID: ``prefix-name`` lower-cased, ß as ss, decomposed to ASCII,
    runs of other characters as one hyphen, at most 64 characters."""
    low = F.replace(F.lower(F.concat_ws("-", prefix, name)), F.lit("ß"), F.lit("ss"))
    folded = ascii_fold(low)
    hyphened = F.regexp_replace(folded, r"[^A-Za-z0-9\t\n]+", "-")
    stripped = F.regexp_replace(hyphened, r"^-+|-+$", "")
    return F.substring(stripped, 1, SLUG_MAX_LENGTH)


# Lot type keyword rules, in order; the first substring match decides.
LOT_TYPE_KEYWORDS = (
    (("parkplatz", "parkplätze"), "lot"),
    (("parkhaus", "parkgarage", "multistorey"), "garage"),
    (("tiefgarage",), "underground"),
    (("parkdeck", "parklevel"), "level"),
    (("garage",), "garage"),
    (("straßenrand",), "street"),
    (("ph ",), "garage"),
    (("tg ",), "underground"),
)


def classify_by_keywords(col: Column, rules=LOT_TYPE_KEYWORDS) -> Column:
    """Label from the first rule whose keyword occurs in the lower-cased text."""
    low = F.lower(col)
    out = None
    for words, label in rules:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit(None).cast("string"))


def map_values(col: Column, mapping: dict, default=None) -> Column:
    """Look ``col`` up in a literal map; a miss gives ``default``."""
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lit_map, col)
    if default is None:
        return hit
    return F.coalesce(hit, F.lit(default))
