"""Sessions: durations, outcomes, duration bands and gap-based visits.

Every session statistic is an algebraic aggregate (min, max, flags), so Spark
combines it map-side and a session with millions of events - a crawler's, for
instance - costs no more than a short one in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS

from cartlens.operators import visits
from cartlens.schema import CART, PURCHASE, REMOVE, SESSION_CART, SESSION_PURCHASE, SESSION_VIEW


def _duration(first: str, last: str) -> F.Column:
    return (F.unix_seconds(F.col(last)) - F.unix_seconds(F.col(first))).cast("bigint")


def session_durations(ev: DataFrame) -> DataFrame:
    """Seconds from the first to the last event of each session (null sessions form one row)."""
    return (
        ev.groupBy("user_session")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .select("user_session", _duration("first", "last").alias("session_duration_seconds"))
    )


def session_outcomes(ev: DataFrame) -> DataFrame:
    """Each non-null session's duration and its furthest funnel step.

    ``purchase`` if the session bought anything, else ``cart_view_only`` if it
    added to a cart, else ``view_only``.  Each session gets exactly one label.
    """
    t = F.col("event_type")
    per_session = (
        ev.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.bool_or(t == PURCHASE).alias("bought"),
            F.bool_or(t == CART).alias("carted"),
        )
    )
    label = (
        F.when(F.col("bought"), F.lit(SESSION_PURCHASE))
        .when(F.col("carted"), F.lit(SESSION_CART))
        .otherwise(F.lit(SESSION_VIEW))
    )
    return per_session.select(
        "user_session", _duration("first", "last").alias("session_duration_seconds"), label.alias("session_type")
    )


def duration_histogram(sessions: DataFrame, bins: int = 10) -> DataFrame:
    """Session counts per equal-width duration band and outcome.

    ``sessions`` has ``session_duration_seconds`` and ``session_type``.  The width
    is the longest duration integer-divided by ``bins`` (at least 1 second); a
    band starts at ``d - d % width``, so the longest session may open an extra
    band.  Empty bands have no row.  Sessions are counted by duration first, so they are
    computed once and the longest duration is found among the few distinct ones.
    """
    d, s = F.col("session_duration_seconds"), F.col("session_type")
    per_duration = sessions.where(d.isNotNull()).groupBy("session_duration_seconds").agg(
        F.count_if(s == SESSION_PURCHASE).alias("purchase"),
        F.count_if(s == SESSION_CART).alias("cart_view_only"),
        F.count_if(s == SESSION_VIEW).alias("view_only"),
    )
    longest = F.max("session_duration_seconds").over(Window.partitionBy())
    width = F.greatest(F.lit(1).cast("bigint"), F.floor(longest / F.lit(bins)).cast("bigint"))
    outcomes = ["purchase", "cart_view_only", "view_only"]
    banded = per_duration.select("session_duration_seconds", width.alias("width"), *outcomes)
    start = (d - F.pmod(d, F.col("width"))).alias("range_start_seconds")
    counts = banded.groupBy(start, "width").agg(*[F.sum(c).alias(c) for c in outcomes])
    start = F.col("range_start_seconds")
    # Minutes rounded half-up to a whole number: floor((seconds + 30) / 60).
    lo = F.floor((start + F.lit(30)) / F.lit(60)).cast("bigint")
    hi = F.floor((start + F.col("width") + F.lit(30)) / F.lit(60)).cast("bigint")
    ranges = F.concat(lo.cast("string"), F.lit(".0 - "), hi.cast("string"), F.lit(".0 minutes"))
    return counts.select(
        F.col("range_start_seconds").cast("bigint").alias("range_start_seconds"),
        ranges.alias("ranges"),
        "purchase",
        "cart_view_only",
        "view_only",
    ).orderBy("range_start_seconds")


def session_duration_histogram(ev: DataFrame, bins: int = 10) -> DataFrame:
    """``duration_histogram`` over the sessions of ``session_outcomes``."""
    return duration_histogram(session_outcomes(ev), bins)


def session_user_conflicts(ev: DataFrame) -> DataFrame:
    """Sessions seen with two or more distinct user ids (sessions should belong to one user)."""
    per_user = (
        ev.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        per_user.groupBy("user_session")
        .agg(F.count("user_id").alias("users"), F.sum("events").alias("events"))
        .where(F.col("users") >= 2)
        .select("user_session", F.col("users").cast("bigint"), F.col("events").cast("bigint"))
    )


def sessionize_by_gap(ev: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits rebuilt from each user's event times (see ``cartlens.operators.visits``)."""
    return visits.sessionize_by_gap(ev, gap_seconds)


def abandoned_cart_sessions(ev: DataFrame) -> DataFrame:
    """Per day, the sessions that left products in the cart and bought nothing, and their value.

    A session belongs to the calendar day of its first event.  Removals are taken off the
    additions of the same product; ``cart_events`` counts the additions left, each valued at
    the product's latest price in the session's cart.
    """
    t = F.col("event_type")
    per_product = (
        ev.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_session", "product_id")
        .agg(
            F.min("event_time").alias("first"),
            F.bool_or(t == PURCHASE).alias("bought"),
            (F.count_if(t == CART) - F.count_if(t == REMOVE)).alias("left"),
            F.max(F.when(t == CART, F.struct("event_time", "price")))["price"].alias("price"),
        )
    )
    left = F.greatest("left", F.lit(0))
    per_session = per_product.groupBy("user_session").agg(
        F.min("first").alias("first"),
        F.bool_or("bought").alias("bought"),
        F.sum(left).alias("carts"),
        F.sum(left * F.col("price")).alias("cart_value"),
    )
    return (
        per_session.where((F.col("carts") > 0) & ~F.col("bought"))
        .groupBy(F.to_date("first").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("carts").cast("bigint").alias("cart_events"),
            F.sum("cart_value").cast("decimal(20,2)").alias("cart_value"),
        )
        .orderBy("date")
    )


# --- DuckDB check queries ------------------------------------------------------

SESSION_DURATIONS_SQL = f"""
WITH {UTC_EVENTS}
SELECT user_session, CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS session_duration_seconds
FROM ev GROUP BY user_session
"""

_OUTCOMES = f"""{UTC_EVENTS},
o AS (SELECT user_session,
             CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS session_duration_seconds,
             CASE WHEN bool_or(event_type = 'purchase') THEN 'purchase'
                  WHEN bool_or(event_type = 'cart') THEN 'cart_view_only'
                  ELSE 'view_only' END AS session_type
      FROM ev WHERE user_session IS NOT NULL GROUP BY user_session)"""

SESSION_OUTCOMES_SQL = f"""
WITH {_OUTCOMES}
SELECT * FROM o
"""

SESSION_DURATION_HISTOGRAM_SQL = f"""
WITH {_OUTCOMES},
t AS (SELECT * FROM o WHERE session_duration_seconds IS NOT NULL),
w AS (SELECT *, (SELECT greatest(1, max(session_duration_seconds) // 10) FROM t) AS width FROM t),
b AS (SELECT session_duration_seconds - session_duration_seconds % width AS start, width, session_type FROM w)
SELECT start AS range_start_seconds,
       CAST((start + 30) // 60 AS VARCHAR) || '.0 - ' || CAST((start + width + 30) // 60 AS VARCHAR) || '.0 minutes' AS ranges,
       count(*) FILTER (WHERE session_type = 'purchase') AS purchase,
       count(*) FILTER (WHERE session_type = 'cart_view_only') AS cart_view_only,
       count(*) FILTER (WHERE session_type = 'view_only') AS view_only
FROM b GROUP BY start, width ORDER BY range_start_seconds
"""

SESSION_USER_CONFLICTS_SQL = f"""
WITH {UTC_EVENTS}
SELECT user_session, count(DISTINCT user_id) AS users, count(*) AS events FROM ev
WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(DISTINCT user_id) >= 2
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH {UTC_EVENTS},
l AS (SELECT user_id, event_time, user_session,
             lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
      FROM ev WHERE event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS opens
      FROM l),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM f)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS events, count(DISTINCT user_session) AS sessions
FROM n GROUP BY user_id, visit_no
"""

ABANDONED_CART_SESSIONS_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT user_session, min(event_time) AS first, bool_or(event_type = 'purchase') AS bought,
             greatest(0, count(*) FILTER (WHERE event_type = 'cart')
                         - count(*) FILTER (WHERE event_type = 'remove_from_cart')) AS remaining,
             max({{'t': event_time, 'price': price}}) FILTER (WHERE event_type = 'cart') AS latest
      FROM ev WHERE user_session IS NOT NULL AND event_time IS NOT NULL GROUP BY user_session, product_id),
s AS (SELECT user_session, min(first) AS first, bool_or(bought) AS bought, sum(remaining) AS carts,
             sum(remaining * latest.price) AS cart_value
      FROM p GROUP BY user_session)
SELECT CAST(first AS DATE) AS date, count(*) AS sessions, CAST(sum(carts) AS BIGINT) AS cart_events,
       CAST(sum(cart_value) AS DECIMAL(20,2)) AS cart_value
FROM s WHERE carts > 0 AND NOT bought GROUP BY 1 ORDER BY 1
"""
