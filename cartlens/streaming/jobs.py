"""Streaming jobs over a folder of event tables: ``job(spark, tables_root) -> DataFrame``.

Each job streams ``shop_events.parquet`` (or ``event_csv_lines.parquet``) from
the folder, processes everything available, and returns the sink's table
after the last batch.  Output and checkpoint go to a fresh folder under the
cluster's shared ``spark.checkpoint.dir``; starting a query again on the same
``StreamPaths`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.runtime import new_work_dir, use_utc
from cartlens.schema import EVENT_SCHEMA
from cartlens.streaming import queries as q

_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def event_stream(spark: SparkSession, root: str, table: str = "shop_events", schema=EVENT_SCHEMA) -> DataFrame:
    """A stream of the rows of ``<root>/<table>.parquet``, stored as one file or as a folder of files."""
    use_utc(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return q.parquet_stream(spark, f"{root}/{table}.parquet", schema)
    return q.parquet_stream(spark, root, schema, f"{table}.parquet")


def _paths(spark: SparkSession, job: str) -> q.StreamPaths:
    base = new_work_dir(spark, job)
    return q.StreamPaths(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-hourly")
    _finish(q.start_hourly_activity(event_stream(spark, root), paths))
    return q.read_hourly_activity(spark, paths)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-daily-sales")
    _finish(q.start_daily_sales(event_stream(spark, root), paths))
    return q.read_daily_sales(spark, paths)


def stream_category_purchases(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-categories")
    _finish(q.start_category_purchases(event_stream(spark, root), paths))
    return q.read_category_purchases(spark, paths)


def stream_session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-sessions")
    _finish(q.start_session_outcomes(event_stream(spark, root), paths))
    return q.read_session_outcomes(spark, paths)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-dedup")
    _finish(q.start_dedup_events(event_stream(spark, root), paths))
    return q.read_dedup_events(spark, paths)


def stream_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the whole stream; at the end of input every visit counts as closed."""
    visits = q.GapVisits(_paths(spark, "stream-visits"))
    _finish(visits.start(event_stream(spark, root)))
    return visits.read(spark, include_open=True)


def stream_prepare_events(spark: SparkSession, root: str) -> DataFrame:
    ingest = q.EventFileIngest(_paths(spark, "stream-ingest"))
    _finish(ingest.start(event_stream(spark, root, "event_csv_lines", _LINES_SCHEMA)))
    return ingest.read(spark)
