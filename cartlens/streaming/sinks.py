"""Exactly-once sinks for ``foreachBatch``.

A micro-batch may be run again after a failure with the same epoch id, so every
sink writes an epoch's output to a folder named after the epoch, overwriting
it: a rerun replaces what the failed attempt left instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    """Keyed results of an updating aggregation, stored as a log of changed rows.

    Each epoch appends the rows it changed (``update`` or ``complete`` output);
    the current table is the latest row per key.  Writes cost only the changed
    rows.  Every ``snapshot_every`` epochs the current table is also written as
    a snapshot, so a reader combines the latest snapshot with the epochs after
    it instead of the whole log.  A snapshot is used only once it is recorded
    in the snapshot log, so one cut short by a failure is ignored and rewritten.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.snapshots = f"{self.path}_snapshots"
        self.snapshot_log = f"{self.path}_snapshot_log"

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")
        if self.snapshot_every and epoch_id > 0 and epoch_id % self.snapshot_every == 0:
            self.snapshot(batch.sparkSession, epoch_id)

    def _latest_snapshot(self, spark: SparkSession, upto: int | None = None) -> int | None:
        try:
            log = spark.read.parquet(self.snapshot_log)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if upto is not None:
            log = log.where(F.col("upto") <= F.lit(upto))
        return log.agg(F.max("upto")).first()[0]

    def _rows(self, spark: SparkSession, upto: int | None = None, before: int | None = None) -> DataFrame:
        """Log rows that decide the current table: the latest snapshot plus later epochs."""
        log = spark.read.parquet(self.path)
        bound = upto if before is None else before - 1
        base = self._latest_snapshot(spark, bound)
        if upto is not None:
            log = log.where(F.col("epoch") <= F.lit(upto))
        if base is not None:
            snap = spark.read.parquet(f"{self.snapshots}/upto={base}")
            snap = snap.withColumn("epoch", F.lit(base).cast(log.schema["epoch"].dataType))
            log = log.where(F.col("epoch") > F.lit(base)).unionByName(snap)
        return log

    def _reduce(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.keys and c != "epoch"]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct("epoch", *values)).alias("r"))
        return latest.select(*self.keys, *[F.col(f"r.{c}").alias(c) for c in values])

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of epoch ``upto`` and record it in the snapshot log."""
        current = self._reduce(self._rows(spark, upto=upto, before=upto))
        current.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(self.snapshot_log)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reduce(self._rows(spark))


class EpochTable:
    """An append-only table written one epoch folder at a time."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, epoch_id: int, partition_by: str | None = None) -> None:
        """Write an epoch's rows; with ``partition_by``, each task should hold few of its values."""
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path}/epoch={epoch_id}")

    def read(self, spark: SparkSession, schema=None, before: int | None = None) -> DataFrame | None:
        """All rows (or those of epochs before ``before``); None when nothing was written."""
        try:
            reader = spark.read
            df = reader.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        if before is not None:
            df = df.where(F.col("epoch") < F.lit(before))
        return df
