"""Calendar parts of event instants.

Spark derives these in the session time zone; the jobs in ``cartlens.plans``
pin the session to UTC (see ``cartlens.runtime.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAINS = {None: None, "second": None, "minute": "minute", "hour": "hour", "day": "day"}


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of an instant: sortable and distinct across years."""
    return F.date_format(ts, "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant."""
    return F.to_date(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(ts, "EEEE")


def weekday_order(ts: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(ts)


def truncate_time(ts: Column, grain: str | None) -> Column:
    """Truncate an instant to ``grain``: None (whole seconds), 'minute', 'hour' or 'day'."""
    if grain not in _GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {sorted(k for k in _GRAINS if k)}")
    unit = _GRAINS[grain]
    return ts if unit is None else F.date_trunc(unit, ts)
