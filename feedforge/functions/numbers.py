"""Typing dirty numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.text import utrim

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"


def parse_int(col: Column, kind: str = "int") -> Column:
    """Optional sign and ASCII digits after a Unicode trim give an integer;
    anything else, or a value outside the type's range, gives null."""
    t = utrim(col)
    return F.when(t.rlike(_INTEGER), t.try_cast(kind))


def parse_decimal(col: Column, kind: str = "double") -> Column:
    """A number with a decimal point or comma; null when unreadable."""
    t = utrim(col)
    return F.when(t.rlike(_DECIMAL), F.replace(t, F.lit(","), F.lit(".")).try_cast(kind))
