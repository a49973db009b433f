"""Row-level cleaning operators: statuses, counts, vocabularies and sheet cells.

All operators are narrow transformations (no shuffle) built from JVM-side
expressions, so they pipeline into a single whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import vocab
from feedforge.functions.numbers import parse_decimal, parse_int
from feedforge.functions.text import map_values, missing_token, utrim


def normalize_status(col: Column, allowed=vocab.READING_STATUSES, other="unknown") -> Column:
    """Trimmed, lower-cased status; values outside ``allowed`` (null included)
    become ``other``."""
    s = F.lower(F.trim(col))
    return F.when(s.isin(*allowed), s).otherwise(F.lit(other))


def complete_counts(df: DataFrame, capacity="capacity", free="num_free",
                    occupied="num_occupied") -> DataFrame:
    """Complete free + occupied = capacity: with capacity null nothing is
    derived; otherwise a missing count is capacity minus the other.  Nothing
    is clamped, so a derived count can be negative."""
    cap, fr, oc = F.col(capacity), F.col(free), F.col(occupied)
    return df.withColumns({
        free: F.when(fr.isNull() & cap.isNotNull(), F.try_subtract(cap, oc)).otherwise(fr),
        occupied: F.when(oc.isNull() & cap.isNotNull(), F.try_subtract(cap, fr)).otherwise(oc),
    })


def counts_conflict(capacity: Column, free: Column, occupied: Column) -> Column:
    """True when all three counts are known and free + occupied differs from capacity."""
    return (capacity.isNotNull() & free.isNotNull() & occupied.isNotNull()
            & ((free.cast("bigint") + occupied) != capacity))


def mask_sentinels(df: DataFrame, status="status", free="num_free",
                   occupied="num_occupied", capacity="capacity") -> DataFrame:
    """Null placeholder numbers: negative counts, capacity of 0 or below, and
    zero counts while the lot is closed."""
    closed = F.lower(F.trim(F.col(status))) == "closed"

    def count(c):
        v = F.col(c)
        return F.when((v < 0) | (closed & (v == 0)), F.lit(None)).otherwise(v)

    return df.withColumns({
        free: count(free),
        occupied: count(occupied),
        capacity: F.when(F.col(capacity) <= 0, F.lit(None)).otherwise(F.col(capacity)),
    })


def derive_status(rules, default="unknown") -> Column:
    """Status from ordered ``(condition, status)`` rules; the first true one wins."""
    out = None
    for cond, status in rules:
        out = F.when(cond, status) if out is None else out.when(cond, status)
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def recode_values(col: Column, mapping: dict, default=None) -> Column:
    """Map a source vocabulary onto ours; a miss gives ``default`` (null by default)."""
    return map_values(col, mapping, default)


def sheet_boolean(col: Column) -> tuple[Column, Column]:
    """(value, bad) for a yes/no cell: ja/yes/wahr true, nein/no/falsch false,
    missing null, other text null and bad."""
    cell = missing_token(col)
    low = F.lower(cell)
    value = F.when(low.isin(*vocab.TRUE_WORDS), True).when(low.isin(*vocab.FALSE_WORDS), False)
    bad = cell.isNotNull() & value.isNull()
    return value, bad


def sheet_duration(col: Column, units=vocab.DURATION_UNITS) -> tuple[Column, Column]:
    """(seconds, bad) for a duration cell: an integer, or ``N unit`` with a unit
    from ``units``; missing null; other text null and bad."""
    cell = missing_token(col)
    unit_map = F.create_map(*[F.lit(x) for kv in units.items() for x in kv])
    n = F.regexp_extract(cell, r"^(\d+)\s+(\S+)$", 1)
    unit = F.regexp_extract(cell, r"^(\d+)\s+(\S+)$", 2)
    per_unit = F.try_element_at(unit_map, unit)
    worded = F.try_multiply(n.try_cast("int"), per_unit)
    value = F.when(cell.rlike(r"^[+-]?\d+$"), cell.try_cast("int")).otherwise(worded)
    return value, cell.isNotNull() & value.isNull()


def sheet_integer_id(col: Column) -> Column:
    """Numeric IDs typed by hand or by a spreadsheet: digits, optionally ``.0``."""
    cell = missing_token(col)
    return F.when(cell.rlike(r"^\d+(\.0)?$"),
                  F.regexp_replace(cell, r"\.0$", "").try_cast("bigint"))


_TIME_OF_DAY = r"^(\d{1,2}):(\d{2})$"


def _hhmm(col: Column) -> Column:
    cell = missing_token(col)
    return F.when(cell.rlike(_TIME_OF_DAY),
                  F.concat(F.lpad(F.regexp_extract(cell, _TIME_OF_DAY, 1), 2, "0"), F.lit(":"),
                           F.regexp_extract(cell, _TIME_OF_DAY, 2)))


# Opening-hours labels and the sheet columns holding their start and end.
OPENING_HOURS_PAIRS = (("Mo-Fr", "mo_fr_start", "mo_fr_end"),
                       ("Sa", "sa_start", "sa_end"),
                       ("Su", "su_start", "su_end"))


def opening_hours(always_open: Column, pairs=OPENING_HOURS_PAIRS) -> Column:
    """OpenStreetMap-style opening hours: ``24/7`` when flagged, else each
    complete ``LABEL HH:mm-HH:mm`` pair joined by ``"; "``; ``""`` if none."""
    parts = []
    for label, start, end in pairs:
        s, e = _hhmm(F.col(start)), _hhmm(F.col(end))
        parts.append(F.when(s.isNotNull() & e.isNotNull(),
                            F.concat(F.lit(label + " "), s, F.lit("-"), e)))
    flag = F.lower(missing_token(always_open)).isin(*vocab.TRUE_WORDS)
    return F.when(flag, F.lit("24/7")).otherwise(F.concat_ws("; ", *parts))


def height_cm(col: Column) -> Column:
    """Heights in metres (``2,10 m``) to truncated whole centimetres; zero,
    negative and unreadable values give null.  Decimal arithmetic avoids the
    binary rounding of doubles (2.01 m is 201 cm, not 200)."""
    cell = F.regexp_replace(utrim(col), r"(?i)\s*m$", "")
    metres = parse_decimal(cell, "decimal(28,16)")
    cm = F.when(metres > 0, F.floor(metres * 100))
    return F.when(cm > 0, cm.try_cast("int"))


def sum_parsed(cols) -> tuple[Column, Column]:
    """(total, n_parsed) over text columns: those that parse as integers are
    summed; the total is null when none parses."""
    parsed = [parse_int(F.col(c), "bigint") for c in cols]
    n = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parsed), F.lit(0))
    total = F.when(n > 0, sum((F.coalesce(p, F.lit(0)) for p in parsed), F.lit(0).cast("bigint")))
    return total, n.cast("int")


# ---------------------------------------------------------------- names and addresses

# Leading words that name a lot's type, longest first so "Parkhaus" wins over "Park".
TYPE_WORDS = ("Wanderparkplatz", "Am Straßenrand", "Multistorey", "Tiefgarage", "Parkgarage", "Parkplatz",
              "Parkhaus", "Parkdeck", "Stellplatz", "Garage", "P+R", "PH", "TG")
# Abbreviations spelled out after the type word is split off.
NAME_REPLACEMENTS = (("PH", "Parkhaus"), ("TG", "Tiefgarage"))


def normalize_names(col: Column, type_words=TYPE_WORDS, suffixes=(r"(\s+und Erweiterung)+",),
                    replacements=NAME_REPLACEMENTS):
    """(clean name, type word, base name) of a lot name.

    White space is collapsed and trimmed; repeated suffixes are cut; a
    leading type word (or one in trailing parentheses, ``Rathaus (PH)``) is
    split off and abbreviations spelled out.
    """
    clean = F.regexp_replace(utrim(col), r"\s+", " ")
    for suffix in suffixes:
        clean = F.regexp_replace(clean, suffix + r"(?=\s+\S+$|$)", "")
    alt = "|".join(w.replace("+", r"\+") for w in type_words)
    lead = F.regexp_extract(clean, rf"(?i)^({alt})\s+", 1)
    trail = F.regexp_extract(clean, rf"(?i)\s*\(({alt})\)", 1)
    word = F.when(lead != "", lead).when(trail != "", trail)
    base = F.when(lead != "", F.regexp_replace(clean, rf"(?i)^({alt})\s+", "")).otherwise(
        F.regexp_replace(clean, rf"(?i)\s*\(({alt})\)", ""))
    spelled = {w.upper(): w for w in type_words}
    spelled.update({short.upper(): full for short, full in replacements})
    canonical = map_values(F.upper(word), spelled)
    return clean, canonical, base


def normalize_address(parts, prefixes=("Adresse:", "Anschrift:")) -> Column:
    """An address from parts with fallbacks: the first non-empty part wins;
    URL-encoded text is decoded, known prefixes removed and line breaks
    joined with ", "."""
    first = F.coalesce(*[F.when(utrim(p) != "", utrim(p)) for p in parts])
    decoded = F.when(first.rlike(r"%[0-9A-Fa-f]{2}"), F.coalesce(F.try_url_decode(first), first)).otherwise(first)
    for prefix in prefixes:
        decoded = F.regexp_replace(decoded, "^" + prefix.replace("+", r"\+") + r"\s*", "")
    joined = F.regexp_replace(decoded, r"\s*(\r?\n)+\s*", ", ")
    return F.when(joined != "", F.regexp_replace(joined, r"[ \t]+", " "))
