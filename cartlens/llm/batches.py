"""Small helpers shared by the operators that work on Arrow batches or stored tables."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartlens import runtime

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the cluster's shared folder and read it back.

    This cuts the lineage: later steps read the files instead of computing the rows
    again, also after executors were lost.
    """
    spark = df.sparkSession
    path = runtime.new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the plans that made them are collected as garbage, which on an idle
    driver can take longer than a whole job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes, at least one row each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // limit
    starts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [batch.num_rows]])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b > a:
            yield batch.slice(a, b - a)


def give_back() -> None:
    """Return free memory to the system: idle Python workers stay alive beside those at work."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_slices(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, column: str = "text", limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply a function to bounded runs of rows inside the tasks.

    ``make`` is called once a task and returns the function; that function gets a
    record batch with texts of about ``limit`` bytes and returns the columns of ``schema`` by name.
    """
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for part in slices(batch, column, limit):
                found = each(part)
                yield pa.RecordBatch.from_arrays(
                    [_column(found[f.name], f.type) for f in arrow], schema=arrow
                )
        del each
        give_back()

    return df.mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))
