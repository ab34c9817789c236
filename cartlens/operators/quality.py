"""Data-quality checks on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS

from cartlens.operators.prepare import equal_rows_together
from cartlens.schema import EVENT_COLUMNS


def duplicate_event_audit(ev: DataFrame) -> DataFrame:
    """Every event row that occurs more than once, with its number of copies.

    Rows are equal when all nine columns are equal, nulls included.
    """
    return (
        equal_rows_together(ev.select(*EVENT_COLUMNS))
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def product_category_changes(ev: DataFrame) -> DataFrame:
    """Products seen under two or more categories, with the categories in time order.

    ``category_ids`` lists each category once, ordered by the first time the
    product was seen in it (ties by id); ``first_change`` is when the second
    category was first seen.
    """
    firsts = (
        ev.where(F.col("event_time").isNotNull())
        .groupBy("product_id", "category_id")
        .agg(F.min("event_time").alias("first_seen"))
    )
    # One entry per category the product was ever in: a small, bounded list.
    per_product = firsts.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "category_id"))).alias("seen")
    )
    return per_product.where(F.size("seen") >= 2).select(
        "product_id",
        F.size("seen").cast("int").alias("categories"),
        F.transform("seen", lambda s: s["category_id"]).alias("category_ids"),
        F.col("seen")[1]["first_seen"].alias("first_change"),
    )


# --- DuckDB check queries ------------------------------------------------------

DUPLICATE_EVENT_AUDIT_SQL = f"""
WITH {UTC_EVENTS}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       count(*) AS copies
FROM ev GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCT_CATEGORY_CHANGES_SQL = f"""
WITH {UTC_EVENTS},
f AS (SELECT product_id, category_id, min(event_time) AS first_seen FROM ev
      WHERE event_time IS NOT NULL GROUP BY product_id, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY first_seen, category_id) AS k FROM f)
SELECT product_id, CAST(count(*) AS INTEGER) AS categories,
       list(category_id ORDER BY first_seen, category_id) AS category_ids,
       max(first_seen) FILTER (WHERE k = 2) AS first_change
FROM r GROUP BY product_id HAVING count(*) >= 2
"""
