"""Estimates for very large inputs: sketches instead of exact distincts and sorts.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) keep a fixed-size state per group, merge
map-side, and never shuffle raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import month_key, utc_date
from cartlens.operators.profiling import DISTINCT_RSD, approx_distinct_counts, is_numeric
from cartlens.operators.sales import purchases
from cartlens.operators.sessions import session_outcomes
from cartlens.schema import VIEW

# Accuracy of the quantile summaries: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_profile_distribution(df: DataFrame, cardinality_threshold: int = 50) -> DataFrame:
    """Estimated distinct non-null values of every column, in one pass."""
    fields = df.schema.fields
    per_column = approx_distinct_counts(df, DISTINCT_RSD)
    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("position") + 1)
    numeric = F.element_at(F.array(*[F.lit(is_numeric(f.dataType)) for f in fields]), F.col("position") + 1)
    d = F.col("distinct_values")
    return per_column.orderBy("position").select(
        names.alias("column_name"),
        d.cast("double").alias("approx_distinct"),
        (~numeric & (d > F.lit(cardinality_threshold))).alias("high_cardinality"),
    )


def approx_distinct_users_by_month(ev: DataFrame) -> DataFrame:
    """Estimated distinct active users per ``yyyy-MM`` month."""
    return (
        ev.where(F.col("event_time").isNotNull())
        .groupBy(month_key(F.col("event_time")).alias("month"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_users"))
        .orderBy("month")
    )


def approx_daily_active_users(ev: DataFrame) -> DataFrame:
    """Estimated distinct users and sessions per calendar day.

    Users and sessions are hashed into one stream of (day, kind, hash) so each
    group keeps a single sketch.
    """
    timed = ev.where(F.col("event_time").isNotNull())
    keys = timed.select(
        utc_date(F.col("event_time")).alias("date"),
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("kind"), F.xxhash64("user_id").alias("h")),
                F.struct(F.lit(1).alias("kind"), F.when(F.col("user_session").isNotNull(), F.xxhash64("user_session")).alias("h")),
            )
        ),
    )
    per_kind = keys.groupBy("date", "kind").agg(F.approx_count_distinct("h", DISTINCT_RSD).alias("d"))
    return (
        per_kind.groupBy("date")
        .agg(
            F.max(F.when(F.col("kind") == 0, F.col("d"))).cast("double").alias("approx_users"),
            F.max(F.when(F.col("kind") == 1, F.col("d"))).cast("double").alias("approx_sessions"),
        )
        .orderBy("date")
    )


def approx_session_duration_quantiles(ev: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile session duration per outcome."""
    sessions = session_outcomes(ev).where(F.col("session_duration_seconds").isNotNull())
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sessions.groupBy("session_type")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "session_type",
            "sessions",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_price_quantiles_by_category(ev: DataFrame) -> DataFrame:
    """Exact purchase count and approximate median and 90th percentile price per category."""
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        purchases(ev)
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("q"))
        .select(
            "category_id",
            "purchases",
            F.col("q")[0].cast("double").alias("median_price"),
            F.col("q")[1].cast("double").alias("p90_price"),
        )
    )


def approx_top_viewed_products(ev: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all views, with their view counts.

    Counts are combined map-side, so each task holds one counter per product it
    saw, and only the per-product counters are shuffled.  The counts are exact,
    which is within any error an estimate would be allowed.
    """
    views = ev.where(F.col("event_type") == F.lit(VIEW))
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    total = per_product.agg(F.sum("views")).scalar()
    return (
        per_product.where(F.col("views") >= F.lit(threshold) * total)
        .select("product_id", F.col("views").cast("double").alias("approx_views"))
        .orderBy(F.col("approx_views").desc(), F.col("product_id").asc())
    )
