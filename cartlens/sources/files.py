"""File sources and sinks: raw CSV lines, prepared event datasets and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from cartlens.sources.csv_lines import read_event_lines, strip_bom


# Text keeps its outer spaces.  An empty text is written as "" and a null as nothing; the
# reader tells them apart as long as its mark for null is a text that no file holds.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = {**CSV_WRITE, "nullValue": "\u0000"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)``, numbered from 1 per file.

    ``file_name`` is the full path, as files in different folders may share a name.
    Files are read in splits by many tasks.  A line's number is its position in
    its split plus the number of lines in the file's earlier splits; the second
    part comes from a small per-split count table, so no file is ever read by
    one task as a whole.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(blocks.select("file_name", "block", "offset", "first_rid"), ["file_name", "block"]).select(
        "file_name",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def _glob(path: str, pattern: str | None) -> str:
    return path if not pattern else f"{path.rstrip('/')}/{pattern}"


def read_events_csv(
    spark: SparkSession, path: str, pattern: str | None = "*.csv", strict_header: bool = True
) -> DataFrame:
    """Typed scan of the headed event CSV files matching ``pattern`` in ``path``.

    Columns bind by the header's names, so files may order them differently;
    cells that do not parse become null.  Pass ``pattern=None`` when ``path``
    already names the files.
    """
    return read_event_lines(read_raw_lines(spark, _glob(path, pattern)), strict_header=strict_header)


def read_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    pattern: str | None = None,
    schema: T.StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Typed scan of a prepared event dataset in ``fmt`` with a fixed schema (the event schema)."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.load(_glob(path, pattern)).select(*schema.fieldNames())


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files with column types inferred from the data (two extra passes).

    Spark binds CSV columns by position, so files with the same header line are read together
    and the groups are joined by column name.  A column that some files lack is null there; one
    whose type differs between groups, other than among numbers, becomes text.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        strip_bom(F.col("value")).alias("line"),
    )
    heads = lines.where("block = 0").groupBy("file").agg(F.min_by("line", "row").alias("header"))
    groups = []
    # One row per header; the file names are what Spark's own scan lists on the driver as well.
    for row in heads.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect():
        part = spark.read.csv(row.files, header=True, inferSchema=True)
        groups.append(part.toDF(*[c.removeprefix("\ufeff") for c in part.columns]))
    if not groups:
        return spark.read.csv(path, header=True, inferSchema=True)
    types: dict[str, set[T.DataType]] = {}
    for field in (f for part in groups for f in part.schema):
        types.setdefault(field.name, set()).add(field.dataType)
    mixed = [c for c, t in types.items() if len(t) > 1 and not all(isinstance(x, T.NumericType) for x in t)]
    merged = None
    for part in groups:
        part = part.withColumns({c: F.col(f"`{c}`").cast("string") for c in mixed if c in part.columns})
        merged = part if merged is None else merged.unionByName(part, allowMissingColumns=True)
    return merged


def write_events(ev: DataFrame, path: str) -> str:
    """Overwrite ``path`` with the events as Parquet and return ``path``.

    Spark's overwrite commit replaces the whole dataset, so a rerun after a
    failed attempt leaves only the rerun's rows.
    """
    ev.select(*EVENT_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def write_report(df: DataFrame, root: str, name: str, preview: int = 20, show: bool = True) -> str:
    """Preview a report, then overwrite ``<root>/results/<name>`` with it as headed CSV.

    Reports are small, ordered tables; they are written as one file so that
    the file keeps the report's row order.
    """
    path = f"{root.rstrip('/')}/results/{name}"
    if show and preview > 0:
        df.show(preview, truncate=False)
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back as text columns."""
    return spark.read.options(**CSV_READ).csv(path)
