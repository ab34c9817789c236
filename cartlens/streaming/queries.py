"""Streaming queries over a stream of shop events or raw event lines.

Aggregations run in Spark's state store and emit changed rows (``update``
mode) to keyed change logs; the state of daily sales is bounded by a watermark
set to the longest lateness the data is allowed (14 days by default).  Session
outcomes, deduplication, visits and raw file ingestion process each micro-batch
with DataFrame operations and tables stored per epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators.activity import funnel_events, hourly_shares
from cartlens.operators.prepare import fill_missing_labels
from cartlens.operators.sales import purchases
from cartlens.operators.visits import SUMMARY_COLUMNS, event_summaries, merge_visits, number_visits
from cartlens.schema import CART, EVENT_COLUMNS, EVENT_SCHEMA, PURCHASE, SESSION_CART, SESSION_PURCHASE, SESSION_VIEW, VIEW
from cartlens.sources.csv_lines import ingest_event_lines
from cartlens.streaming.sinks import ChangeLog, EpochTable

LATENESS = "14 days"
LATENESS_SECONDS = 14 * 24 * 3600


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def parquet_stream(
    spark: SparkSession, folder: str, schema=EVENT_SCHEMA, pattern: str = "*.parquet", files_per_batch: int = 1000
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match ``pattern``."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(df: DataFrame, mode: str, sink, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink: all available input, or every minute."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- hourly activity ----------------------------------------------------------


def start_hourly_activity(events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep per-hour view, cart and purchase counts up to date."""
    t = F.col("event_type")
    counts = funnel_events(events).groupBy(F.hour("event_time").alias("hour")).agg(
        F.count_if(t == VIEW).alias("total_views"),
        F.count_if(t == CART).alias("total_cart"),
        F.count_if(t == PURCHASE).alias("total_purchase"),
    )
    log = ChangeLog(paths.output, ["hour"])
    return _start(counts, "update", log.write, paths, available_now)


def read_hourly_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    counts = ChangeLog(paths.output, ["hour"]).read(spark)
    total = F.col("total_views") + F.col("total_cart") + F.col("total_purchase")
    return hourly_shares(counts.withColumn("total_interactions", total))


# --- daily sales --------------------------------------------------------------


def start_daily_sales(events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Purchase revenue and count per day, revised while late purchases can arrive.

    Daily state is dropped once the watermark passes the day's end, which
    bounds the state to the lateness window.
    """
    daily = (
        purchases(events)
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("purchases"))
        .select(F.to_date(F.col("day.start")).alias("date"), "sales", "purchases")
    )
    log = ChangeLog(paths.output, ["date"])
    return _start(daily, "update", log.write, paths, available_now)


def read_daily_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return (
        ChangeLog(paths.output, ["date"])
        .read(spark)
        .select("date", F.col("sales").cast("decimal(20,2)").alias("sales"), F.col("purchases").cast("bigint"))
        .orderBy("date")
    )


# --- category purchases -------------------------------------------------------


def start_category_purchases(events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running purchase count per (category_id, category_code)."""
    counts = purchases(events).groupBy("category_id", "category_code").agg(F.count(F.lit(1)).alias("sales"))
    log = ChangeLog(paths.output, ["category_id", "category_code"])
    return _start(counts, "update", log.write, paths, available_now)


def read_category_purchases(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return ChangeLog(paths.output, ["category_id", "category_code"]).read(spark).select(
        "category_id", "category_code", F.col("sales").cast("bigint")
    )


# --- session outcomes ---------------------------------------------------------


_PIECES_SCHEMA = "user_session string, first timestamp, last timestamp, bought int, carted int"


def start_session_outcomes(events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Per session and batch: first and last event time and the funnel steps reached.

    Minima, maxima and flags combine exactly when the batches' pieces are read, so the stream
    keeps no state and rows count however late they arrive.
    """
    pieces = EpochTable(paths.output)
    t = F.col("event_type")

    def keep(batch: DataFrame, epoch_id: int) -> None:
        per_session = batch.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.max((t == PURCHASE).cast("int")).alias("bought"),
            F.max((t == CART).cast("int")).alias("carted"),
        )
        pieces.write(per_session, epoch_id)

    return _start(events.select("user_session", "event_time", "event_type"), "append", keep, paths, available_now)


def read_session_outcomes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    pieces = EpochTable(paths.output).read(spark)
    if pieces is None:
        pieces = spark.createDataFrame([], _PIECES_SCHEMA)
    s = pieces.groupBy("user_session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("bought").alias("bought"),
        F.max("carted").alias("carted"),
    )
    label = (
        F.when(F.col("bought") == 1, F.lit(SESSION_PURCHASE))
        .when(F.col("carted") == 1, F.lit(SESSION_CART))
        .otherwise(F.lit(SESSION_VIEW))
    )
    return s.select(
        "user_session",
        (F.unix_seconds("last") - F.unix_seconds("first")).cast("bigint").alias("session_duration_seconds"),
        label.alias("session_type"),
    )


# --- deduplication ------------------------------------------------------------


def unseen_events(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The distinct event rows that aren't in ``stored``, with their ``event_date``.

    ``stored`` is partitioned by event date, so only the days of ``rows`` are read from it.  New and
    stored rows are shuffled once, by ranges of days and of a hash of the row: equal rows meet, a
    task gets few days, and a busy day is spread over several tasks.
    """
    day = F.coalesce(F.to_date("event_time"), F.lit("1970-01-01").cast("date"))  # rows without a time go to one day
    columns = [*EVENT_COLUMNS, "event_date"]
    found = rows.select(*EVENT_COLUMNS, day.alias("event_date"), F.lit(False).alias("known"))
    if stored is not None:
        # A list of calendar days lets Spark skip the folders of all others, which a join would read.
        days = [r["event_date"] for r in found.select("event_date").distinct().collect()]
        stored = stored.where(F.col("event_date").isin(days))
        found = found.unionByName(stored.select(*columns, F.lit(True).alias("known")))
    found = found.withColumn("place", F.xxhash64(*EVENT_COLUMNS)).repartitionByRange("event_date", "place")
    fresh = found.groupBy(*columns, "place").agg(F.max("known").alias("known")).where(~F.col("known"))
    return fresh.select(*columns)


def append_new(table: EpochTable, rows: DataFrame, epoch_id: int) -> None:
    """Append the distinct event rows that no earlier epoch stored."""
    stored = table.read(rows.sparkSession, before=epoch_id)
    table.write(unseen_events(rows, stored), epoch_id, partition_by="event_date")


def _stored_events(spark: SparkSession, table: EpochTable) -> DataFrame:
    stored = table.read(spark)
    return spark.createDataFrame([], EVENT_SCHEMA) if stored is None else stored.select(*EVENT_COLUMNS)


def start_dedup_events(events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct event row on once, appending to a Parquet table.

    Rows are compared with those stored for the same days, so a copy is found however late it comes.
    """
    table = EpochTable(paths.output)
    return _start(events, "append", lambda batch, epoch_id: append_new(table, batch, epoch_id), paths, available_now)


def read_dedup_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _stored_events(spark, EpochTable(paths.output))


# --- gap-based visits ---------------------------------------------------------

_PROGRESS_SCHEMA = "epoch bigint, max_time bigint"
_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("sessions", T.ArrayType(T.StringType())),
    ]
)


class GapVisits:
    """Visits per user from a stream of events, closed after a pause of ``gap_seconds``.

    State is the set of open visit summaries, stored per epoch.  Each batch's
    events are merged with the open visits (a late event can extend, join or
    bridge them); a visit is closed and written once the watermark (latest
    event time minus the lateness bound) is more than the gap past its end,
    since no admissible late event can reach it any more.  Events older than
    the previous watermark go to a table of their own (``late_events``); the
    final result at the end of input includes them.
    """

    def __init__(self, paths: StreamPaths, gap_seconds: int = 1800, lateness_seconds: int = LATENESS_SECONDS):
        self.paths = paths
        self.gap = gap_seconds
        self.lateness = lateness_seconds
        root = paths.output.rstrip("/")
        self.closed = EpochTable(f"{root}/closed")
        self.late = EpochTable(f"{root}/late")
        self.open_root = f"{root}/open"
        self.progress = EpochTable(f"{root}/progress")

    def _last(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, int | None]:
        prog = self.progress.read(spark, before=before)
        if prog is None:
            return None, None
        row = prog.agg(F.max("epoch"), F.max("max_time")).first()
        return row[0], row[1]

    def _open(self, spark: SparkSession, epoch: int | None) -> DataFrame:
        if epoch is None:
            return spark.createDataFrame([], _SUMMARY_SCHEMA)
        return spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{self.open_root}/epoch={epoch}")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        last_epoch, last_max = self._last(spark, before=epoch_id)
        micros = F.unix_micros("event_time")
        timed = batch.where(F.col("event_time").isNotNull())
        if last_max is not None:
            watermark = F.lit(last_max - self.lateness * 1_000_000)
            self.late.write(timed.where(micros < watermark), epoch_id)
            timed = timed.where(micros >= watermark)
        batch_max = timed.agg(F.max(micros)).first()[0]
        known = [v for v in (last_max, batch_max) if v is not None]
        max_time = max(known) if known else None
        merged = merge_visits(self._open(spark, last_epoch).unionByName(event_summaries(timed)), self.gap)
        merged = merged.persist()
        target = f"{self.open_root}/epoch={epoch_id}"
        if max_time is None:
            merged.write.mode("overwrite").parquet(target)
            self.closed.write(merged.limit(0), epoch_id)
        else:
            horizon = F.lit(max_time - (self.lateness + self.gap) * 1_000_000)
            merged.where(F.col("end") >= horizon).write.mode("overwrite").parquet(target)
            self.closed.write(merged.where(F.col("end") < horizon), epoch_id)
        merged.unpersist()
        spark.createDataFrame([(epoch_id, max_time)], _PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            f"{self.progress.path}/epoch={epoch_id}"
        )

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        cols = events.select("user_id", "event_time", "user_session")
        return _start(cols, "append", self.process, self.paths, available_now)

    def late_events(self, spark: SparkSession) -> DataFrame:
        """Events that came after their visits had been closed; count them to see whether the lateness bound fits."""
        late = self.late.read(spark)
        if late is None:
            return spark.createDataFrame([], "user_id bigint, event_time timestamp, user_session string")
        return late.drop("epoch")

    def read(self, spark: SparkSession, include_open: bool = True) -> DataFrame:
        """Closed visits; with ``include_open`` all visits at the end of input, late events merged in."""
        last_epoch, _ = self._last(spark)
        if last_epoch is None:
            return number_visits(spark.createDataFrame([], _SUMMARY_SCHEMA))
        closed = self.closed.read(spark)
        visits = closed.where(F.col("epoch") <= F.lit(last_epoch)).select(*SUMMARY_COLUMNS)
        if include_open:
            visits = visits.unionByName(self._open(spark, last_epoch))
            late = self.late_events(spark)
            if not late.isEmpty():
                visits = merge_visits(visits.unionByName(event_summaries(late)), self.gap)
        return number_visits(visits)


# --- raw file ingestion -------------------------------------------------------


class EventFileIngest:
    """Validate raw event lines as they land and append new distinct rows.

    Each batch's lines are parsed against the headers seen so far.  Lines that
    land before their file's header wait until it arrives.  Valid rows get
    their labels filled, and rows equal to any already appended are dropped.
    Rejected lines go to a quarantine table.  All tables are written per epoch,
    so a batch run again replaces its own earlier attempt.
    """

    def __init__(self, paths: StreamPaths):
        self.paths = paths
        root = paths.output.rstrip("/")
        self.events = EpochTable(f"{root}/events")
        self.quarantine = EpochTable(f"{root}/quarantine")
        self.headers = EpochTable(f"{root}/headers")
        self.waiting = EpochTable(f"{root}/waiting")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        waiting = self.waiting.read(spark, before=epoch_id)
        if waiting is not None:  # each epoch writes all lines that still wait after it
            batch = batch.unionByName(waiting.where(F.col("epoch") == F.lit(epoch_id - 1)).drop("epoch"))
        self.headers.write(batch.where(F.col("line_no") == 1).select("file_name", "line_no", "line"), epoch_id)
        headers = self.headers.read(spark).where(F.col("epoch") <= F.lit(epoch_id)).drop("epoch")
        self.waiting.write(batch.join(headers, "file_name", "left_anti"), epoch_id)
        events, rejected = ingest_event_lines(batch.join(headers, "file_name", "left_semi"), header_lines=headers)
        append_new(self.events, fill_missing_labels(events.select(*EVENT_COLUMNS)), epoch_id)
        self.quarantine.write(rejected, epoch_id)

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(lines, "append", self.process, self.paths, available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        return _stored_events(spark, self.events)
