"""Repeatable pseudo-random numbers derived from row values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values of ``cols``.

    It is the top 53 bits of a 64-bit xxHash, so it is uniform enough for
    sampling, and it does not depend on how the rows are partitioned.  Nulls
    are values of their own.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
