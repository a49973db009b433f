"""Checking raw nested records against a source's contract.

A contract is data: ``(path, kind, required, bounds)`` rules over a Variant
record.  Presence, JSON type, URL form and numeric bounds are checked with
Variant functions in the JVM; each failure becomes ``(path, reason)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_ok(t: Column, kind: str) -> Column:
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "number":
        return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    if kind in ("string", "url"):
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "object":
        return t.startswith("OBJECT")
    if kind == "array":
        return t.startswith("ARRAY")
    raise ValueError(f"unknown kind {kind}")


def contract_failures(record: Column, contract) -> Column:
    """Array of ``(path, reason)`` for the rules ``record`` breaks."""
    checks = []
    for rule in contract:
        path, kind, required = rule[:3]
        bounds = rule[3] if len(rule) > 3 else None
        v = F.try_variant_get(record, path, "variant")
        present = v.isNotNull() & ~F.is_variant_null(v)
        t = F.schema_of_variant(v)
        reason = F.when(~present, F.lit("missing") if required else F.lit(None))
        reason = reason.when(~_type_ok(t, kind), F.lit(f"not_{kind}"))
        if kind == "url":
            reason = reason.when(~F.try_variant_get(v, "$", "string").rlike(r"^https?://\S+$"), F.lit("not_url"))
        if bounds:
            lo, hi = bounds
            num = F.try_variant_get(v, "$", "double")
            if lo is not None:
                reason = reason.when(num < lo, F.lit("below_range"))
            if hi is not None:
                reason = reason.when(num > hi, F.lit("above_range"))
        checks.append(F.when(reason.isNotNull(), F.struct(F.lit(path).alias("path"), reason.alias("reason"))))
    return F.array_compact(F.array(*checks))


def validate_contract(df: DataFrame, record: str, contract, keys) -> DataFrame:
    """One row per broken rule: ``keys``, path and reason."""
    return df.select(*keys, F.inline(contract_failures(F.col(record), contract)))
