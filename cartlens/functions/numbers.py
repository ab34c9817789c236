"""Exact ratios and rounding.

Ratios of counts are rounded in integer arithmetic so that a value lying exactly
on a rounding tie goes up, as in school rounding, instead of depending on the
binary value of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def half_up_ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half-up to ``places`` decimals.

    Both operands are non-negative integers (counts).  The result is a double and
    is null when the denominator is 0 or null.
    """
    unit = 10**places
    num = numerator.cast("decimal(38,0)") * F.lit(2 * unit * scale)
    den = denominator.cast("decimal(38,0)")
    steps = F.floor(F.try_divide(num + den, den * F.lit(2)))
    return F.when(den > 0, steps.cast("double") / F.lit(float(unit)))
