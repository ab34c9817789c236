"""Products as they were: the category and brand that held at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.operators.prepare import latest_product_rows, parse_local_time

_LABELS = ["category_id", "category_code", "brand"]


def label_periods(ev: DataFrame) -> DataFrame:
    """product_id, its labels and the time ``since`` and ``until`` which (exclusive) they held.

    The first period has no start and the last no end, so each time lies in one period.  Of
    several labels at one time the greatest count, nulls lowest.  Changes are looked for within each
    day first, so no task orders all events of a much-viewed product.
    """
    labels = F.max(F.struct(*_LABELS)).alias("labels")
    seen = ev.where("product_id is not null and event_time is not null").groupBy("product_id", "event_time").agg(labels)

    def changes(rows: DataFrame, *within) -> DataFrame:
        order = Window.partitionBy("product_id", *within).orderBy("event_time")
        rows = rows.withColumn("before", F.lag("labels").over(order))
        return rows.where("before is null or not labels <=> before").drop("before")

    periods = changes(changes(seen, F.to_date("event_time")))
    order = Window.partitionBy("product_id").orderBy("event_time")
    since = F.when(F.row_number().over(order) > 1, F.col("event_time"))
    return periods.select("product_id", since.alias("since"), F.lead("event_time").over(order).alias("until"), "labels.*")


def events_with_category_of_the_time(facts: DataFrame, products: DataFrame, ev: DataFrame) -> DataFrame:
    """Rebuild nine-column events from narrow facts with the labels that each product had at the time.

    Labels come from the period of ``ev`` (see :func:`label_periods`) that holds the fact's time, or from
    the greatest row of ``products`` if the time can't be read or ``ev`` lacks the product.  Each fact gives
    one event.  Products have few periods, so the join keeps its size; adaptive execution splits hot ones.
    """
    time = parse_local_time(F.col("date_time")) if dict(facts.dtypes)["date_time"] == "string" else F.col("date_time")
    rows = facts.withColumn("event_time", time.cast("timestamp")).alias("f")
    periods = label_periods(ev).withColumn("known", F.lit(True)).alias("p")
    at = F.col("f.event_time")
    held = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until"))) & at.isNotNull()
    rows = rows.join(periods, (F.col("f.product_id") == F.col("p.product_id")) & held, "left")
    listed = latest_product_rows(products).alias("c")
    rows = rows.join(listed, F.col("f.product_id") == F.col("c.product_id"), "left")

    def label(name: str):
        return F.when(F.col("known"), F.col(f"p.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    price = F.col("f.price").cast("decimal(10,2)").alias("price")
    return rows.select("f.event_time", "f.event_type", "f.product_id", *map(label, _LABELS), price, "f.user_id", "f.user_session")


# --- DuckDB check queries ------------------------------------------------------

_GREATEST = "category_id DESC NULLS LAST, category_code DESC NULLS LAST, brand DESC NULLS LAST"

EVENTS_WITH_CATEGORY_OF_THE_TIME_SQL = f"""
WITH {UTC_EVENTS},
s AS (SELECT product_id, event_time, category_id, category_code, brand,
             row_number() OVER (PARTITION BY product_id, event_time ORDER BY {_GREATEST}) AS k,
             min(event_time) OVER (PARTITION BY product_id) AS first FROM ev WHERE event_time IS NOT NULL),
a AS (SELECT *, CASE WHEN event_time > first THEN event_time ELSE TIMESTAMP '0001-01-01' END AS since, true AS known FROM s WHERE k = 1),
c AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_GREATEST}) AS k FROM product_catalog),
f AS (SELECT timezone('UTC', try_strptime(date_time, '%Y-%m-%dT%H:%M:%S.%g%z')) AS event_time, event_type, product_id, price,
             user_id, user_session FROM event_facts)
SELECT f.event_time, f.event_type, f.product_id, CASE WHEN known THEN a.category_id ELSE c.category_id END AS category_id,
       CASE WHEN known THEN a.category_code ELSE c.category_code END AS category_code,
       CASE WHEN known THEN a.brand ELSE c.brand END AS brand, f.price, f.user_id, f.user_session
FROM f ASOF LEFT JOIN a ON f.product_id = a.product_id AND f.event_time >= a.since
LEFT JOIN c ON c.id = f.product_id AND c.k = 1
"""
