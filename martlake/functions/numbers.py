"""Numeric helpers: rounding, guarded division and exact percentage decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(col: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero, on the binary value.

    ``round(x * 10^d) / 10^d`` rounds the double actually stored, so a sum such
    as 1.0049999999 (printed 1.005) becomes 1.0.  Spark's two-argument
    ``round`` rounds the shortest decimal spelling instead and would give 1.01.
    The scaled form agrees with common SQL engines on every value we tried.
    """
    c = _col(col).cast("double")
    if digits == 0:
        return F.round(c)
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent_decimal(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as DECIMAL(5,2), rounded half away from zero, exactly.

    Works on non-negative integer counts with integer arithmetic, so no
    floating-point or double rounding can move a share across a half.
    NULL when ``whole`` is 0.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = F.when(w > 0, (p * F.lit(20000) + w).cast("decimal(38,0)") / (w * F.lit(2)).cast("decimal(38,0)"))
    return (F.floor(hundredths).cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)")
