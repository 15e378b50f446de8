"""Exact ratios of whole numbers, rounded half away from zero.

Money and counts are whole numbers; the reports print ratios of them rounded
to 0 or 2 places. Dividing in doubles rounds 23 / 160 x 100 to 14.37 instead
of 14.38, and a decimal quotient carries only six places, so a value just
below a half can round up. These helpers round with whole-number arithmetic
instead: round(n / d) = sign(n d) * floor((2|n| + |d|) / (2|d|)).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _floor_div_nonneg(a: Column, b: Column) -> Column:
    """floor(a / b) for whole a >= 0 and b > 0, exactly."""
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    return ((a - F.pmod(a, b)) / b).cast(_WHOLE)


def rounded_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as a decimal.

    Null when either side is null or the divisor is zero.
    """
    n = num.cast(_WHOLE) * F.lit(10**scale).cast(_WHOLE)
    d = den.cast(_WHOLE)
    magnitude = _floor_div_nonneg(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = magnitude * F.signum(n).cast(_WHOLE) * F.signum(d).cast(_WHOLE)
    scaled = (signed / F.lit(10**scale).cast(_WHOLE)).cast(f"decimal(38,{scale})")
    return F.when(d != 0, scaled)


def rounded_ratio_long(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number (bigint)."""
    return rounded_ratio(num, den, 0).cast("long")


def rounded_percent(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den x 100, rounded half away from zero to ``scale`` places, as double."""
    return rounded_ratio(num.cast(_WHOLE) * 100, den, scale).cast("double")


def truncated_quotient(num: Column, den: Column) -> Column:
    """Whole-number quotient of num / den, rounded toward zero; null at zero divisor."""
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    magnitude = _floor_div_nonneg(F.abs(n), F.abs(d))
    signed = magnitude * F.signum(n).cast(_WHOLE) * F.signum(d).cast(_WHOLE)
    return F.when(d != 0, signed.cast("long"))


def zero_if_null(c: Column) -> Column:
    """Replace a missing measure with 0."""
    return F.coalesce(c, F.lit(0))
