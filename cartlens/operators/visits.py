"""Gap-based visits: merge time intervals per user.

A visit is a maximal run of a user's events in which consecutive events are at
most ``gap`` apart.  Visits are built by merging interval summaries
``(user_id, start, end, events, sessions)``: two summaries belong to one visit
when one starts at most ``gap`` after the other ends.  Merging is associative,
so it runs in two levels - first inside (user, hour slice) partitions, then
over the few summaries each slice leaves per user - and one very busy user
never lands in a single task.  The same merge serves the batch job and the
streaming job, where late events join, extend or bridge open visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE_MICROS = 3600 * 1_000_000
SUMMARY_COLUMNS = ("user_id", "start", "end", "events", "sessions")


def event_summaries(ev: DataFrame) -> DataFrame:
    """One single-event summary per timed event (times in epoch microseconds)."""
    t = F.unix_micros("event_time")
    return ev.where(F.col("event_time").isNotNull()).select(
        "user_id",
        t.alias("start"),
        t.alias("end"),
        F.lit(1).cast("bigint").alias("events"),
        F.when(F.col("user_session").isNotNull(), F.array("user_session"))
        .otherwise(F.array().cast("array<string>"))
        .alias("sessions"),
    )


def _merge_level(summaries: DataFrame, gap_micros: int, by: list[str]) -> DataFrame:
    """Merge summaries within ``by`` partitions, ordered by start."""
    order = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end").over(order)
    flagged = summaries.withColumn(
        "opens", (reach.isNull() | (F.col("start") - reach > F.lit(gap_micros))).cast("int")
    )
    running = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    grouped = flagged.withColumn("group_no", F.sum("opens").over(running))
    return grouped.groupBy(*by, "group_no").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").cast("bigint").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("sessions"))).alias("sessions"),
    ).select(*SUMMARY_COLUMNS)


def merge_visits(summaries: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge interval summaries into whole visits: one row per visit."""
    gap = gap_seconds * 1_000_000
    sliced = summaries.withColumn("slice", F.floor(F.col("start") / F.lit(_SLICE_MICROS)))
    local = _merge_level(sliced, gap, ["user_id", "slice"])
    return _merge_level(local, gap, ["user_id"])


def number_visits(visits: DataFrame, first_no: F.Column | None = None) -> DataFrame:
    """Rows of (user_id, visit_no, visit_start, visit_end, events, sessions), numbered by start."""
    w = Window.partitionBy("user_id").orderBy("start")
    no = F.row_number().over(w)
    if first_no is not None:
        no = no + first_no - F.lit(1)
    return visits.select(
        "user_id",
        no.cast("int").alias("visit_no"),
        F.timestamp_micros("start").alias("visit_start"),
        F.timestamp_micros("end").alias("visit_end"),
        F.col("events").cast("bigint").alias("events"),
        F.size("sessions").cast("bigint").alias("sessions"),
    )


def sessionize_by_gap(ev: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits rebuilt from each user's event times, a new one after a pause over ``gap_seconds``.

    One row per (user_id, visit_no), numbered from 1 in time order, with the
    visit's first and last instants, its events (repeats counted) and the
    number of distinct non-null sessions in it.  Equal times never split.
    """
    return number_visits(merge_visits(event_summaries(ev), gap_seconds))
