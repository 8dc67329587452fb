"""Numeric expressions: strict integer parsing and percentage change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number field of a dump line: an optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_long(text: Column | str) -> Column:
    """A 64-bit integer when the text is a sign plus digits that fit, else null."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def pct_variation(cur: Column | str, prev: Column | str) -> Column:
    """``round(100 * (cur - prev) / prev, 1)`` computed exactly, halves away from zero.

    0.0 when there is no previous value, null when the previous value is 0.
    The quotient is rounded in integer arithmetic on tenths of a percent:
    ``floor(|n| / |d| + 1/2) = (2|n| + |d| - r) / (2|d|)`` with ``r`` the
    exact remainder, so a true half is never confused with a value a hair
    away from it, which floating-point division cannot promise.
    """
    c = _c(cur).cast(_WIDE)
    p = _c(prev).cast(_WIDE)
    num = (c - p) * F.lit(1000).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    top = F.abs(num) * two + F.abs(p)
    bottom = F.abs(p) * two
    tenths = ((top - top % bottom) / bottom).cast(_WIDE)
    negative = (num < 0) != (p < 0)
    signed = F.when(negative, -tenths).otherwise(tenths)
    return (F.when(p.isNull(), F.lit(0.0))
            .when(p == 0, F.lit(None).cast("double"))
            .otherwise(signed.cast("double") / F.lit(10.0)))


def abs_variation(variation: Column | str) -> Column:
    """Size of a (rounded) percentage change."""
    return F.abs(_c(variation))
