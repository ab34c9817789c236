"""Column-level helpers built only from Spark's built-in expressions."""

from cartlens.functions.numbers import half_up_ratio, safe_ratio
from cartlens.functions.timeparts import (
    month_key,
    truncate_time,
    utc_date,
    weekday_name,
    weekday_order,
)
from cartlens.functions.formatting import count_text, currency_text, percent_text
from cartlens.functions.hashing import unit_hash

__all__ = [
    "count_text",
    "currency_text",
    "half_up_ratio",
    "month_key",
    "percent_text",
    "safe_ratio",
    "truncate_time",
    "unit_hash",
    "utc_date",
    "weekday_name",
    "weekday_order",
]
