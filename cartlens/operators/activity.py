"""When shoppers are active: hours, weekdays, days, brands and new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import half_up_ratio, month_key, safe_ratio, truncate_time, utc_date
from cartlens.functions import weekday_name, weekday_order
from cartlens.schema import CART, FUNNEL_TYPES, PURCHASE, UNKNOWN_BRAND, VIEW


def funnel_events(ev: DataFrame) -> DataFrame:
    """Rows with a time and an event type of view, cart or purchase."""
    return ev.where(F.col("event_type").isin(*FUNNEL_TYPES) & F.col("event_time").isNotNull())


def hourly_activity(ev: DataFrame) -> DataFrame:
    """Count and share of views, cart additions and purchases per hour of day."""
    t = F.col("event_type")
    counts = (
        funnel_events(ev)
        .groupBy(F.hour("event_time").alias("hour"))
        .agg(
            F.count_if(t == VIEW).alias("total_views"),
            F.count_if(t == CART).alias("total_cart"),
            F.count_if(t == PURCHASE).alias("total_purchase"),
        )
        .withColumn("total_interactions", F.col("total_views") + F.col("total_cart") + F.col("total_purchase"))
    )
    return hourly_shares(counts)


def hourly_activity_from(instants: DataFrame) -> DataFrame:
    """``hourly_activity`` rolled up from whole-second ``instant_counts``."""
    t, e = F.col("event_type"), F.col("events")
    counts = (
        instants.groupBy(F.hour("instant").alias("hour"))
        .agg(
            F.sum(F.when(t == VIEW, e).otherwise(0)).alias("total_views"),
            F.sum(F.when(t == CART, e).otherwise(0)).alias("total_cart"),
            F.sum(F.when(t == PURCHASE, e).otherwise(0)).alias("total_purchase"),
        )
        .withColumn("total_interactions", F.col("total_views") + F.col("total_cart") + F.col("total_purchase"))
    )
    return hourly_shares(counts)


def hourly_shares(counts: DataFrame) -> DataFrame:
    """Add per-type shares to hourly counts and order by total, then hour."""
    total = F.col("total_interactions")
    return counts.select(
        F.col("hour").cast("int").alias("hour"),
        F.col("total_views").cast("bigint").alias("total_views"),
        safe_ratio(F.col("total_views"), total).alias("view_per"),
        F.col("total_cart").cast("bigint").alias("total_cart"),
        safe_ratio(F.col("total_cart"), total).alias("cart_per"),
        F.col("total_purchase").cast("bigint").alias("total_purchase"),
        safe_ratio(F.col("total_purchase"), total).alias("purchase_per"),
        total.cast("bigint").alias("total_interactions"),
    ).orderBy(F.col("total_interactions").desc(), F.col("hour").asc())


def instant_counts(ev: DataFrame, grain: str | None = None) -> DataFrame:
    """Events per exact (instant, type), the instant truncated to ``grain`` first."""
    return (
        funnel_events(ev)
        .groupBy(truncate_time(F.col("event_time"), grain).alias("instant"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def weekday_activity(ev: DataFrame, grain: str | None = None) -> DataFrame:
    """Per weekday and type: active instants and mean events per active instant.

    An instant is a whole second by default, or an hour or day with ``grain``.
    ``*_count`` counts active instants, ``*_avg`` is their mean number of events
    rounded half-up to 2 places, and ``total_events`` counts the rows.
    """
    return weekday_activity_from(instant_counts(ev, grain))


def weekday_activity_from(instants: DataFrame, grain: str | None = None) -> DataFrame:
    """``weekday_activity`` from ``instant_counts``; with ``grain`` they are truncated first."""
    per_instant = instants
    if grain is not None:
        per_instant = instants.groupBy(truncate_time(F.col("instant"), grain).alias("instant"), "event_type").agg(
            F.sum("events").alias("events")
        )
    t, e = F.col("event_type"), F.col("events")
    aggs = []
    for kind in (PURCHASE, CART, VIEW):
        aggs.append(F.count_if(t == kind).alias(f"{kind}_count"))
        aggs.append(F.sum(F.when(t == kind, e)).alias(f"{kind}_events"))
    by_day = per_instant.groupBy(
        weekday_name(F.col("instant")).alias("day"), weekday_order(F.col("instant")).alias("day_order")
    ).agg(*aggs, F.sum(e).alias("total_events"))
    cols = ["day"]
    for kind in (PURCHASE, CART, VIEW):
        cols.append(F.col(f"{kind}_count"))
        cols.append(half_up_ratio(F.col(f"{kind}_events"), F.col(f"{kind}_count"), 2).alias(f"{kind}_avg"))
    cols.append((F.col("purchase_count") + F.col("cart_count") + F.col("view_count")).alias("total_interactions"))
    cols.append(F.col("total_events").cast("bigint").alias("total_events"))
    return by_day.orderBy(F.col("purchase_count").desc(), F.col("day_order").asc()).select(*cols)


def weekday_intensity(ev: DataFrame, grain: str | None = None) -> DataFrame:
    """Mean events per active instant by weekday and type, by the purchase average."""
    return weekday_intensity_from(instant_counts(ev, grain))


def weekday_intensity_from(instants: DataFrame, grain: str | None = None) -> DataFrame:
    """``weekday_intensity`` from ``instant_counts``."""
    act = weekday_activity_from(instants, grain)
    order = F.when(F.col("day") == "Monday", 0)
    for i, name in enumerate(("Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"), start=1):
        order = order.when(F.col("day") == name, i)
    return act.select(
        "day",
        F.col("cart_avg").alias("cart"),
        F.col("purchase_avg").alias("purchase"),
        F.col("view_avg").alias("view"),
        order.alias("day_order"),
    ).orderBy(F.col("purchase").desc_nulls_last(), F.col("day_order").asc()).drop("day_order")


def busiest_days(ev: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` calendar days with the most events of any type."""
    return (
        ev.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("interactions"))
        .orderBy(F.col("interactions").desc(), F.col("event_date").asc())
        .limit(n)
    )


def brand_share(ev: DataFrame, n: int = 5) -> DataFrame:
    """The known brands with the most events and their percentage of all events.

    Null and ``unknown`` brands are not ranked but stay in the denominator.
    """
    per_brand = ev.groupBy("brand").agg(F.count(F.lit(1)).alias("interactions"))
    # The total is a window over one row a brand, so the events are read once and filtered afterwards.
    per_brand = per_brand.withColumn("total", F.sum("interactions").over(Window.partitionBy()))
    share = half_up_ratio(F.col("interactions"), F.col("total"), 2, scale=100)
    return (
        per_brand.where(F.col("brand").isNotNull() & (F.col("brand") != F.lit(UNKNOWN_BRAND)))
        .orderBy(F.col("interactions").desc(), F.col("brand").asc())
        .limit(n)
        .select("brand", "interactions", share.alias("percentage"))
    )


def new_users_per_month(ev: DataFrame) -> DataFrame:
    """Number of users whose earliest event falls in each ``yyyy-MM`` month."""
    first = (
        ev.where(F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_seen"))
    )
    return (
        first.groupBy(month_key(F.col("first_seen")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
        .orderBy("month")
    )


def category_funnel(ev: DataFrame) -> DataFrame:
    """Per category: views, cart additions and purchases, and the step-to-step rates.

    ``cart_rate`` is carts per view, ``purchase_rate`` purchases per cart and
    ``conversion`` purchases per view; each is null when its divisor is 0.
    Ordered by purchases, then views, descending, then category_id.
    """
    t = F.col("event_type")
    counts = ev.where(t.isin(*FUNNEL_TYPES)).groupBy("category_id").agg(
        F.count_if(t == VIEW).alias("views"),
        F.count_if(t == CART).alias("carts"),
        F.count_if(t == PURCHASE).alias("purchases"),
    )
    return counts.select(
        "category_id",
        "views",
        "carts",
        "purchases",
        safe_ratio(F.col("carts"), F.col("views")).alias("cart_rate"),
        safe_ratio(F.col("purchases"), F.col("carts")).alias("purchase_rate"),
        safe_ratio(F.col("purchases"), F.col("views")).alias("conversion"),
    ).orderBy(F.col("purchases").desc(), F.col("views").desc(), F.col("category_id").asc())


# --- DuckDB check queries ------------------------------------------------------

HOURLY_ACTIVITY_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT CAST(hour(event_time) AS INTEGER) AS hour,
             count(*) FILTER (WHERE event_type = 'view') AS total_views,
             count(*) FILTER (WHERE event_type = 'cart') AS total_cart,
             count(*) FILTER (WHERE event_type = 'purchase') AS total_purchase
      FROM ev WHERE event_type IN ('view', 'cart', 'purchase') AND event_time IS NOT NULL GROUP BY 1)
SELECT hour, total_views, CAST(total_views AS DOUBLE) / (total_views + total_cart + total_purchase) AS view_per,
       total_cart, CAST(total_cart AS DOUBLE) / (total_views + total_cart + total_purchase) AS cart_per,
       total_purchase, CAST(total_purchase AS DOUBLE) / (total_views + total_cart + total_purchase) AS purchase_per,
       total_views + total_cart + total_purchase AS total_interactions
FROM c ORDER BY total_interactions DESC, hour
"""

_WEEKDAYS = f"""{UTC_EVENTS},
g AS (SELECT event_time, event_type, count(*) AS n FROM ev
      WHERE event_type IN ('view', 'cart', 'purchase') AND event_time IS NOT NULL GROUP BY 1, 2),
w AS (SELECT dayname(event_time) AS day, isodow(event_time) AS dow,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
             CAST(sum(n) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_events,
             count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
             CAST(sum(n) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_events,
             count(*) FILTER (WHERE event_type = 'view') AS view_count,
             CAST(sum(n) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_events,
             CAST(sum(n) AS BIGINT) AS total_events
      FROM g GROUP BY 1, 2),
a AS (SELECT *,
        CASE WHEN purchase_count = 0 THEN NULL
             ELSE CAST((200 * purchase_events + purchase_count) // (2 * purchase_count) AS DOUBLE) / 100 END AS purchase_avg,
        CASE WHEN cart_count = 0 THEN NULL
             ELSE CAST((200 * cart_events + cart_count) // (2 * cart_count) AS DOUBLE) / 100 END AS cart_avg,
        CASE WHEN view_count = 0 THEN NULL
             ELSE CAST((200 * view_events + view_count) // (2 * view_count) AS DOUBLE) / 100 END AS view_avg
      FROM w)"""

WEEKDAY_ACTIVITY_SQL = f"""
WITH {_WEEKDAYS}
SELECT day, purchase_count, purchase_avg, cart_count, cart_avg, view_count, view_avg,
       purchase_count + cart_count + view_count AS total_interactions, total_events
FROM a ORDER BY purchase_count DESC, dow
"""

WEEKDAY_INTENSITY_SQL = f"""
WITH {_WEEKDAYS}
SELECT day, cart_avg AS cart, purchase_avg AS purchase, view_avg AS view
FROM a ORDER BY purchase_avg DESC NULLS LAST, dow
"""

BUSIEST_DAYS_SQL = f"""
WITH {UTC_EVENTS}
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS interactions FROM ev
WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY interactions DESC, event_date LIMIT 10
"""

BRAND_SHARE_SQL = f"""
WITH {UTC_EVENTS},
b AS (SELECT brand, count(*) AS interactions, (SELECT count(*) FROM ev) AS total FROM ev
      WHERE brand IS NOT NULL AND brand <> 'unknown' GROUP BY brand)
SELECT brand, interactions, CAST((20000 * interactions + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM b ORDER BY interactions DESC, brand LIMIT 5
"""

NEW_USERS_PER_MONTH_SQL = f"""
WITH {UTC_EVENTS},
f AS (SELECT user_id, min(event_time) AS first_seen FROM ev WHERE event_time IS NOT NULL GROUP BY user_id)
SELECT strftime(first_seen, '%Y-%m') AS month, count(*) AS new_users FROM f GROUP BY 1 ORDER BY 1
"""

CATEGORY_FUNNEL_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT category_id, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM ev WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY category_id)
SELECT category_id, views, carts, purchases,
       CASE WHEN views = 0 THEN NULL ELSE CAST(carts AS DOUBLE) / views END AS cart_rate,
       CASE WHEN carts = 0 THEN NULL ELSE CAST(purchases AS DOUBLE) / carts END AS purchase_rate,
       CASE WHEN views = 0 THEN NULL ELSE CAST(purchases AS DOUBLE) / views END AS conversion
FROM c ORDER BY purchases DESC, views DESC, category_id
"""
