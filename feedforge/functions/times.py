"""Time parsing and zone conversion that does not depend on the session zone.

Instants are handled as epoch seconds.  A local wall-clock time is first built
as if it were UTC (``wall``); converting it to an instant in zone ``tz`` uses
the zone offsets in force a day before and a day after and accepts only a
candidate that maps back to the same wall clock.  A wall time inside a
daylight-saving gap has no such candidate and one inside the repeated hour has
two; both count as unreadable, as a strict parser would treat them.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Berlin"
DAY = 86400

# Region names known to the time-zone database on this host.
KNOWN_ZONES = tuple(sorted(zoneinfo.available_timezones() | {"UTC"}))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0-23, of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), 24).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def whole_seconds(ts: Column) -> Column:
    """Cut fractions of a second."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def zone_offset(seconds: Column, tz: Column) -> Column:
    """Offset in seconds of zone ``tz`` at the instant ``seconds``."""
    ts = F.timestamp_seconds(seconds)
    return F.unix_seconds(F.from_utc_timestamp(ts, tz)) - seconds


# The zone names as one SQL list: the IN predicate is built in a single call
# and the optimizer turns it into a hash-set lookup.
_ZONE_LIST = ", ".join(f"'{z}'" for z in KNOWN_ZONES)


def known_zone(tz: str) -> Column:
    """Whether column ``tz`` (a name) holds a known zone name."""
    return F.expr(f"`{tz}` IN ({_ZONE_LIST})")


def local_to_epoch(wall: Column, tz: Column, before: Column, after: Column) -> Column:
    """Epoch seconds of wall-clock ``wall`` (seconds, as if UTC) in zone ``tz``;
    null when the wall time does not exist or is ambiguous in that zone.
    ``tz`` must be a known zone name (see ``known_zone``); ``before`` and
    ``after`` are columns holding its offsets a day before and after ``wall``.

    No zone of the time-zone database changes its offset twice within days, so
    where both are equal, the offset holds for the time between."""
    cand_a, cand_b = wall - before, wall - after
    ok_a = (cand_a + zone_offset(cand_a, tz)) == wall
    ok_b = (cand_b + zone_offset(cand_b, tz)) == wall
    return (F.when(before == after, cand_a)
            .when(ok_a & ~ok_b, cand_a)
            .when(ok_b & ~ok_a, cand_b))


_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Offsets reach from -18:00 to +18:00; a minute has seconds 0 to 59.
_HOURS, _SIXTY = r"(?:0\d|1[0-8])", r"[0-5]\d"
_ISO = rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:{_SIXTY}(\.\d+)?(Z|[+-]{_HOURS}:?{_SIXTY})?$"
_ISO_COLON = rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:{_SIXTY}(\.\d+)?(Z|[+-]{_HOURS}:{_SIXTY})?$"
_SPACED = rf"^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:{_SIXTY}$"
_DOTTED = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})$"
_RFC822 = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (" + "|".join(_MONTHS)
           + rf") \d{{4}} \d{{2}}:\d{{2}}:{_SIXTY} [+-]{_HOURS}{_SIXTY}$")


def _wall(date_time: Column) -> Column:
    """Wall clock ``y-M-d H:m:s`` as epoch seconds read in UTC; null for impossible dates."""
    return F.unix_seconds(F.concat(date_time, F.lit("Z")).try_cast("timestamp"))


def with_parsed_time(df: DataFrame, text: str, tz: str, out: str, colon: bool = False) -> DataFrame:
    """Add column ``out``: epoch seconds of the time text in column ``text``,
    null when unreadable.

    Accepted: ISO ``yyyy-MM-ddTHH:mm:ss[.f][Z|+HH:mm]``, ``yyyy-MM-dd HH:mm:ss``,
    day-first ``d.M.yyyy H:mm`` and RFC 822 ``EEE, dd MMM yyyy HH:mm:ss +HHmm``.
    An ISO offset may leave out its colon unless ``colon`` is set.
    An offset in the text wins; otherwise the time is local to the zone in
    column ``tz``, which must be a known zone name.

    Each format is brought to ``y-M-d H:m:s``, which Spark's own cast reads.
    Looking up a zone is the dearest step, so the offsets are columns of their
    own: Spark would work out an expression again wherever it is used.
    """
    t = F.col(text)
    month_map = F.create_map(*[F.lit(x) for i, m in enumerate(_MONTHS) for x in (m, str(i + 1))])
    kind = (F.when(t.rlike(_ISO_COLON if colon else _ISO), F.lit(1)).when(t.rlike(_SPACED), F.lit(2))
            .when(t.rlike(_DOTTED), F.lit(3)).when(t.rlike(_RFC822), F.lit(4)))
    k, w, u, o, z, l, b, a = (f"__{out}_{x}" for x in ("kind", "wall", "tail", "off", "zone", "local", "before", "after"))
    kc, tail = F.col(k), F.col(u)

    def word(i):
        return F.split_part(t, F.lit(" "), F.lit(i))

    # As a pattern's end also matches before a line end, what follows is dropped.
    dotted = F.regexp_replace(t, _DOTTED.replace("$", "(?s:.*)"), "$3-$2-$1 $4:$5:00")
    rfc = F.concat(word(4), F.lit("-"), F.try_element_at(month_map, word(3)), F.lit("-"), word(2), F.lit(" "), word(5))
    sign = F.when(F.substring(tail, 1, 1) == "-", -1).otherwise(1)
    staged = df.withColumn(k, kind).withColumns({
        w: _wall(F.when(kc.isin(1, 2), F.substring(t, 1, 19)).when(kc == 3, dotted).when(kc == 4, rfc)),
        u: F.when(kc.isin(1, 4), F.regexp_extract(t, r"(Z|[+-]\d{2}:?\d{2})$", 1)),
        z: F.when(known_zone(tz), F.col(tz)),
    })
    staged = staged.withColumn(o, F.when(tail == "Z", F.lit(0)).when(
        tail != "", sign * (F.substring(tail, 2, 2).cast("int") * 3600 + F.right(tail, F.lit(2)).cast("int") * 60)))
    staged = staged.withColumn(l, F.when(F.col(o).isNull(), F.col(z)))
    staged = staged.withColumns({b: zone_offset(F.col(w) - DAY, F.col(l)), a: zone_offset(F.col(w) + DAY, F.col(l))})
    staged = staged.withColumn(
        out,
        F.when(F.col(z).isNotNull(),
               F.when(F.col(o).isNotNull(), F.col(w) - F.col(o))
               .otherwise(local_to_epoch(F.col(w), F.col(l), F.col(b), F.col(a)))))
    return staged.drop(k, w, u, o, z, l, b, a)


def utc_iso(ts: Column, suffix: str = "Z", micros: bool = True) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, ``.ffffff`` only when the microseconds
    are not zero, then ``suffix``.  Built from epoch arithmetic, so the session
    zone does not matter."""
    us = F.unix_micros(ts)
    secs = F.floor(us / 1_000_000)
    frac = (us - secs * 1_000_000).cast("int")
    day = F.date_from_unix_date(F.floor(secs / DAY).cast("int"))
    tod = (secs - F.floor(secs / DAY) * DAY).cast("int")
    clock = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"),
                            ((tod % 3600) / 60).cast("int"), tod % 60)
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock)
    if micros:
        text = F.concat(text, F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit("")))
    return F.when(ts.isNotNull(), F.concat(text, F.lit(suffix)))
