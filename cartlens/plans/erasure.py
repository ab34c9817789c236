"""Erase users from a stored event table, month by month, so that a stop at any point loses nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import month_key
from cartlens.plans.pipelines import read_or_empty
from cartlens.schema import EVENT_COLUMNS, EVENT_SCHEMA

_STORED = T.StructType([*EVENT_SCHEMA.fields, T.StructField("month", T.StringType())])


def store_events(ev: DataFrame, table: str) -> None:
    """Write events under ``table``, one folder a month; events without a time are kept under ``undated``."""
    rows = ev.select(*EVENT_COLUMNS, F.coalesce(month_key(F.col("event_time")), F.lit("undated")).alias("month"))
    rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{table}/events")


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The events under ``table`` with their month."""
    return read_or_empty(spark, f"{table}/events", _STORED)


def erase_users(spark: SparkSession, table: str, users: DataFrame) -> DataFrame:
    """Erase all events of the ``user_id`` values in ``users``; repeated and unknown ids do no harm.

    Only months that hold such events are rewritten.  What stays of them is written beside the table
    first and then put in place, so a run that stopped is completed by the next one, and no copy of an
    erased row is left.  Each month is written by itself: writing several at once would make every task
    sort its rows by month.  Returns, for each month the table held, ``users_erased``, ``rows_erased`` and
    ``rows_left``; a run that completes an earlier one counts only what that one had not prepared.
    """
    complete_erasure(spark, table)
    stored = stored_events(spark, table)
    asked = users.select("user_id").where("user_id is not null").distinct()
    asked.write.mode("overwrite").parquet(f"{table}/erasure/asked")  # a few files, as each month reads them
    asked = spark.read.schema(asked.schema).parquet(f"{table}/erasure/asked")
    found = stored.select("month", "user_id").join(asked.withColumn("asked", F.lit(True)), "user_id", "left")
    # Rows are added up for each user first, which spreads a busy account and a busy month over tasks.
    found = found.groupBy("month", "user_id", "asked").agg(F.count("*").alias("n")).groupBy("month").agg(
        F.count("asked").alias("users_erased"),
        F.coalesce(F.sum(F.when(F.col("asked"), F.col("n"))), F.lit(0)).alias("rows_erased"),
        F.coalesce(F.sum(F.when(F.col("asked").isNull(), F.col("n"))), F.lit(0)).alias("rows_left"),
    )
    found.write.mode("overwrite").parquet(f"{table}/erasure/counts")
    found = spark.read.schema(found.schema).parquet(f"{table}/erasure/counts")
    months = found.where("rows_erased > 0").select("month")
    _write_empty(spark, f"{table}/erasure/kept", _STORED)  # a stopped run may have left other months there
    for month in [r["month"] for r in months.collect()]:
        kept = stored.where(F.col("month") == month).join(asked, "user_id", "left_anti")
        kept.select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{table}/erasure/kept/month={month}")
    _write_empty(spark, f"{table}/erasure/asked", asked.schema)
    months.write.mode("overwrite").parquet(f"{table}/erasure/ready")
    complete_erasure(spark, table)
    return found


def complete_erasure(spark: SparkSession, table: str) -> None:
    """Put prepared months in place of the stored ones, if there are any."""
    ready = [r["month"] for r in read_or_empty(spark, f"{table}/erasure/ready", "month string").collect()]
    if not ready:
        return
    kept = spark.read.schema(_STORED).parquet(f"{table}/erasure/kept")
    for month in ready:  # calendar months; one without rows left is overwritten too
        kept.where(F.col("month") == month).drop("month").write.mode("overwrite").parquet(f"{table}/events/month={month}")
    _write_empty(spark, f"{table}/erasure/ready", "month string")
    _write_empty(spark, f"{table}/erasure/kept", _STORED)


def _write_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> None:
    """Put an empty table in place of the one at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


# --- DuckDB check queries ------------------------------------------------------

#: For requests by every user whose id is divisible by 100.
ERASED_USERS_SQL = f"""
WITH {UTC_EVENTS}
SELECT coalesce(strftime(event_time, '%Y-%m'), 'undated') AS month, count(DISTINCT user_id) FILTER (user_id % 100 = 0) AS users_erased,
       count(*) FILTER (user_id % 100 = 0) AS rows_erased, count(*) FILTER (user_id % 100 <> 0 OR user_id IS NULL) AS rows_left
FROM ev GROUP BY 1
"""
