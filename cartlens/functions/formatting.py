"""Display text for report cells.

Money reads ``$ 1,234.50``, shares ``12.34 %`` and counts ``1,234``.  Spark's
``format_number`` rounds half to even; null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_text(c: Column) -> Column:
    """``$ `` followed by the amount with two decimals and thousands separators."""
    return F.concat(F.lit("$ "), F.format_number(c, 2))


def percent_text(fraction: Column) -> Column:
    """A fraction shown as a percentage with two decimals, e.g. 0.1234 -> ``12.34 %``."""
    return F.concat(F.format_number(fraction.cast("double") * F.lit(100.0), 2), F.lit(" %"))


def count_text(c: Column) -> Column:
    """An integer with thousands separators."""
    return F.format_number(c, 0)
