"""Multi-step jobs that land, prepare, export and maintain event datasets.

Outputs are overwritten with Spark's commit protocol, and incremental jobs
keep a small log table next to their data recording what has been applied, so
a job stopped part way can simply be run again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.prepare import (
    attach_products,
    drop_duplicate_events,
    fill_missing_labels,
    monthly_extract,
    prepare_events,
    split_events,
)
from cartlens.plans.reports import run_insight_reports
from cartlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from cartlens.sources.csv_lines import ingest_event_lines, parse_event_lines, split_parsed
from cartlens.sources.files import CSV_READ, CSV_WRITE, read_raw_lines

log = logging.getLogger(__name__)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def ingest_event_files(lines: DataFrame, dest: str) -> tuple[str, str]:
    """Parse raw event lines, writing valid typed events and the quarantine as Parquet.

    Returns the paths of ``<dest>/events`` and ``<dest>/quarantine``.
    """
    # Both outputs come from one parse of each line, kept while they are written.
    parsed = parse_event_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    events, rejected = split_parsed(parsed, lines)
    events_path, quarantine_path = _join(dest, "events"), _join(dest, "quarantine")
    events.write.mode("overwrite").parquet(events_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    parsed.unpersist()
    return events_path, quarantine_path


def prepare_event_sample(
    lines: DataFrame, dest: str, fraction: float = 0.1, seed: int | None = None
) -> tuple[str, int]:
    """Raw event lines to a deduplicated, label-filled sample stored as Parquet at ``dest``.

    The raw row count N is observed while the sample is written, so the raw
    input is read once.  Returns ``(dest, N)``.
    """
    events, rejected = ingest_event_lines(lines)
    seen = Observation("raw_events")
    raw = events.select(*EVENT_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
    prepare_events(raw, fraction, seed).write.mode("overwrite").parquet(dest)
    raw_rows = int(seen.get["rows"])
    print(f"Prepared a {fraction:.0%} sample of {raw_rows:,} raw events at {dest}")
    return dest, raw_rows


def prepare_event_files(
    spark: SparkSession,
    source: str,
    pattern: str = "*.csv",
    fraction: float = 0.1,
    dest: str | None = None,
    seed: int | None = None,
) -> tuple[str, int]:
    """Raw event CSV files in ``source`` to a prepared sample at ``dest`` (``<source>/sample``).

    Returns the sample's path and the number of valid raw events.
    """
    lines = read_raw_lines(spark, f"{source.rstrip('/')}/{pattern}")
    return prepare_event_sample(lines, dest or _join(source, "sample"), fraction, seed)


def run_reports(
    spark: SparkSession,
    path: str,
    prepared: bool = True,
    dest: str | None = None,
    fraction: float = 0.3,
    pattern: str = "*.csv",
    show: bool = True,
) -> DataFrame:
    """The eight marketing reports from prepared events at ``path``, or from raw CSV files there.

    Raw files are first prepared into a ``fraction`` sample at ``<dest>/sample``.
    Reports are written under ``<dest>/results``; ``dest`` defaults to ``path``.
    """
    dest = dest or path
    if not prepared:
        path, _ = prepare_event_files(spark, path, pattern, fraction, _join(dest, "sample"))
    return run_insight_reports(spark, spark.read.schema(EVENT_SCHEMA).parquet(path), dest, show)


def raw_to_insight_reports(
    lines: DataFrame, dest: str, fraction: float = 0.3, seed: int | None = None, show: bool = True
) -> DataFrame:
    """Prepare a sample of raw event lines at ``<dest>/sample``, then write the eight reports."""
    spark = lines.sparkSession
    sample_path, _ = prepare_event_sample(lines, _join(dest, "sample"), fraction, seed)
    return run_insight_reports(spark, spark.read.schema(EVENT_SCHEMA).parquet(sample_path), dest, show)


def monthly_extract_export(ev: DataFrame, dest: str, n: int = 3000) -> DataFrame:
    """Write the first ``n`` events of each month in session order, one headed CSV per month.

    Each month's rows (at most ``n``) go to one task and one file,
    ``<dest>/month=<yyyy-MM>/part-*.csv``, in position order.  Returns the
    written extract read back.
    """
    extract = monthly_extract(ev, n)
    (
        extract.withColumn("part_month", F.col("month"))
        .repartition("part_month")
        .sortWithinPartitions("part_month", "position")
        .write.mode("overwrite")
        .partitionBy("part_month")
        .options(**CSV_WRITE)
        .csv(dest)
    )
    return read_extract(ev.sparkSession, dest)


EXTRACT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("position", T.IntegerType()), *EVENT_SCHEMA.fields]
)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Monthly extract files read back with their types."""
    df = spark.read.options(**CSV_READ).schema(EXTRACT_SCHEMA).csv(path)
    return df.select(*EXTRACT_SCHEMA.fieldNames())


def split_layout_export(ev: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Write the event log as narrow facts and a distinct product table, headed CSV each.

    Returns ``(facts, products)`` read back from ``<dest>/events`` and ``<dest>/products``.
    """
    spark = ev.sparkSession
    facts, products = split_events(ev)
    facts_path, products_path = _join(dest, "events"), _join(dest, "products")
    facts.write.mode("overwrite").options(**CSV_WRITE).csv(facts_path)
    products.write.mode("overwrite").options(**CSV_WRITE).csv(products_path)
    fact_schema = "event_type string, date_time timestamp, user_id bigint, user_session string, product_id bigint, price decimal(10,2)"
    product_schema = "id bigint, category_id bigint, category_code string, brand string"
    return (
        spark.read.options(**CSV_READ).schema(fact_schema).csv(facts_path),
        spark.read.options(**CSV_READ).schema(product_schema).csv(products_path),
    )


def split_layout_reports(facts: DataFrame, products: DataFrame, dest: str, show: bool = True) -> DataFrame:
    """Rebuild events from the split layout, store them once, then write the eight reports."""
    spark = facts.sparkSession
    events_path = _join(dest, "events")
    attach_products(facts, products).write.mode("overwrite").parquet(events_path)
    return run_insight_reports(spark, spark.read.schema(EVENT_SCHEMA).parquet(events_path), dest, show)


# --- incremental loading of landed event files --------------------------------

_LOADED_SCHEMA = "file_name string, batch_id bigint"


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table, or an empty one of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def only_dates_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows on the event dates that ``batch`` touches.

    The stored table is partitioned by ``event_date`` and the batch's dates are
    a short list (calendar days), so the semi join is broadcast and Spark
    prunes the other dates' folders at run time: checking a batch for rows
    already stored reads only the days it covers.
    """
    dates = batch.select("event_date").distinct()
    return stored.join(F.broadcast(dates), "event_date", "left_semi")


def _null_safe_anti(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    return left.join(right, cond, "left_anti")


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned events at ``table``, with the ``event_date`` they are partitioned by."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return read_or_empty(spark, _join(table, "events"), schema)


def new_files(lines: DataFrame, table: str) -> DataFrame:
    """Names of the files in ``lines`` that the load log of ``table`` lacks."""
    loaded = read_or_empty(lines.sparkSession, _join(table, "loaded_files"), _LOADED_SCHEMA)
    return lines.select("file_name").distinct().join(loaded, "file_name", "left_anti")


def load_new_event_files(
    lines: DataFrame, table: str, files_per_batch: int | None = None, most_batches: int | None = None
) -> DataFrame:
    """Add landed event files to the cleaned event table at ``table``, each file once.

    Files not yet in the table's load log are taken in file-name order,
    ``files_per_batch`` at a time (all of them in one batch by default), until none or
    ``most_batches`` are done.  A batch's valid rows get their labels
    filled, repeats inside the batch are dropped and rows already stored are
    left out; they are appended to ``<table>/events`` (partitioned by event
    date), rejected lines to ``<table>/quarantine``, and the files to the load
    log ``<table>/loaded_files``.  A batch that was stored but not logged when a
    run stopped is simply applied again: its rows are already stored and its
    quarantine is overwritten, so nothing is added twice.  Returns the stored events.
    """
    spark = lines.sparkSession
    events_path, quarantine_path, log_path = (
        _join(table, "events"),
        _join(table, "quarantine"),
        _join(table, "loaded_files"),
    )
    done = 0
    while most_batches is None or done < most_batches:
        done += 1
        loaded = read_or_empty(spark, log_path, _LOADED_SCHEMA)
        batch_id = (loaded.agg(F.max("batch_id")).first()[0] or 0) + 1
        waiting = new_files(lines, table)
        if files_per_batch:
            waiting = waiting.orderBy("file_name").limit(files_per_batch)
        names_path = _join(table, "batch_files", f"batch_id={batch_id}")
        waiting.write.mode("overwrite").parquet(names_path)
        names = spark.read.schema("file_name string").parquet(names_path)
        if names.isEmpty():
            break
        # The file list has a measured size: Spark broadcasts it when it is small.
        batch_lines = lines.join(names, "file_name", "left_semi")
        parsed = parse_event_lines(batch_lines).persist(StorageLevel.MEMORY_AND_DISK)
        events, rejected = split_parsed(parsed, batch_lines)
        fresh = drop_duplicate_events(fill_missing_labels(events.select(*EVENT_COLUMNS))).withColumn(
            "event_date", F.to_date("event_time")
        )
        stored = only_dates_of(stored_events(spark, table), fresh)
        new_rows = _null_safe_anti(fresh, stored, [*EVENT_COLUMNS, "event_date"])
        # Rebalancing by date gives few files per date; adaptive execution splits
        # a date that holds a large share of the batch over several tasks.
        new_rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(events_path)
        rejected.write.mode("overwrite").parquet(_join(quarantine_path, f"batch_id={batch_id}"))
        parsed.unpersist()
        names.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)
        log.info("loaded batch %d", batch_id)
    return stored_events(spark, table).select(*EVENT_COLUMNS)


# --- product dimension kept up to date from event batches ---------------------

PRODUCT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("last_seen", T.TimestampType()),
    ]
)
_COMMIT_SCHEMA = "version bigint, batch_id bigint"


def latest_product_state(rows: DataFrame) -> DataFrame:
    """Per product, the attributes of its latest event.

    Latest means the greatest (time, category_id, category_code, brand, price),
    compared in that order with nulls lowest; this order is total, so merging
    in any batching gives the same table.
    """
    return (
        rows.groupBy("product_id")
        .agg(F.max(F.struct("last_seen", "category_id", "category_code", "brand", "price")).alias("s"))
        .select("product_id", "s.category_id", "s.category_code", "s.brand", "s.price", "s.last_seen")
    )


def product_state_of_events(ev: DataFrame) -> DataFrame:
    """The product dimension of a set of events (null times ignored)."""
    return latest_product_state(
        ev.where(F.col("event_time").isNotNull()).select(
            "product_id", F.col("event_time").alias("last_seen"), "category_id", "category_code", "brand", "price"
        )
    )


class ProductDimension:
    """A product table at ``path``, one row per product, merged batch by batch.

    Each merge writes a new version folder and then appends (version, batch_id)
    to a commit log; readers take the latest committed version.  A merge that
    stopped before its commit leaves an unreferenced folder that the next merge
    overwrites, and a batch already in the log is skipped, so no batch is lost
    or applied twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/_commits", _COMMIT_SCHEMA)

    def _head(self) -> tuple[int, int]:
        row = self._commits().agg(F.max("version"), F.max("batch_id")).first()
        return int(row[0] or 0), int(row[1] or 0)

    def applied_batch(self) -> int:
        """The highest batch id merged (0 if none)."""
        return self._head()[1]

    def current(self) -> DataFrame:
        version, _ = self._head()
        if version == 0:
            return self.spark.createDataFrame([], PRODUCT_DIM_SCHEMA)
        return self.spark.read.schema(PRODUCT_DIM_SCHEMA).parquet(f"{self.path}/v={version}")

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of events; returns False when the batch was merged before."""
        version, _ = self._head()
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        merged = latest_product_state(
            self.current().unionByName(product_state_of_events(batch))
        )
        target = f"{self.path}/v={version + 1}"
        merged.write.mode("overwrite").parquet(target)
        self.spark.createDataFrame([(version + 1, batch_id)], _COMMIT_SCHEMA).write.mode("append").parquet(
            f"{self.path}/_commits"
        )
        return True


def upsert_product_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], path: str) -> DataFrame:
    """Merge numbered event batches into the product table at ``path``; return the table."""
    dim = ProductDimension(spark, path)
    for batch_id, batch in batches:
        dim.merge(batch, batch_id)
    return dim.current()
