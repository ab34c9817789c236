"""Reports kept current as event files are delivered, from totals of each day that new rows alone change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import activity, sales
from cartlens.plans import pipelines, reports

#: The stored totals of a day, by folder, and how they are computed from its events.
DAY_TOTALS = {
    "purchase_totals": sales.purchase_totals,
    "instant_counts": activity.instant_counts,
    "purchases": sales.purchases,
}


def changed_days(spark: SparkSession, table: str) -> DataFrame:
    """event_date and rows of the days whose totals are missing or older than the stored events.

    Events are only ever added, so a day has changed exactly if it has more rows than when its
    totals were stored.  Counting reads no column of the events.
    """
    now = pipelines.stored_events(spark, table).groupBy("event_date").agg(F.count("*").alias("rows"))
    done = pipelines.read_or_empty(spark, f"{table}/totals/days", "event_date date, rows bigint")
    same = now["event_date"].eqNullSafe(done["event_date"]) & (now["rows"] == done["rows"])
    return now.join(done, same, "left_anti")


def refresh_totals(spark: SparkSession, table: str) -> reports.ReportInputs:
    """Bring the totals under ``table`` up to date and return them as report inputs.

    Only changed days are read and replaced.  Their row counts are stored last: if a run stops before,
    the next one does the same days again.
    """
    days_path = f"{table}/totals/changed"
    changed_days(spark, table).write.mode("overwrite").parquet(days_path)
    days = spark.read.schema("event_date date, rows bigint").parquet(days_path)  # one row a calendar day at most
    rows = pipelines.only_dates_of(pipelines.stored_events(spark, table), days)
    for name, total in DAY_TOTALS.items():
        found = total(rows)
        if "event_date" not in found.columns:
            found = found.withColumn("event_date", F.col("date") if "date" in found.columns else F.to_date("instant"))
        _replace_days(found, f"{table}/totals/{name}")
    _replace_days(days, f"{table}/totals/days")

    def stored(name: str) -> DataFrame:
        schema = DAY_TOTALS[name](pipelines.stored_events(spark, table)).schema
        return pipelines.read_or_empty(spark, f"{table}/totals/{name}", schema)

    return reports.ReportInputs(stored("purchases"), stored("purchase_totals"), stored("instant_counts"))


def _replace_days(rows: DataFrame, path: str) -> None:
    writer = rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)


def refresh_reports_on_delivery(lines: DataFrame, table: str, dest: str, files_per_delivery: int | None = None, show: bool = False) -> DataFrame:
    """Load delivered files into the event table at ``table`` and rewrite the eight reports under ``dest`` after each delivery.

    Files that aren't loaded yet are taken in file-name order, ``files_per_delivery`` at a time (all at once
    by default); see :func:`pipelines.load_new_event_files` for how each is parsed, merged and logged.  Reports
    cover everything stored so far.  Called again it loads nothing twice, and reports that a stopped run left
    behind are written again.  Returns one row per report of the last delivery.
    """
    spark = lines.sparkSession
    while True:
        pipelines.load_new_event_files(lines, table, files_per_delivery, most_batches=1)
        written = reports.write_reports(spark, refresh_totals(spark, table), reports.INSIGHT_REPORTS, dest, show)
        if pipelines.new_files(lines, table).isEmpty():
            return written
