"""Erased users leave no rows behind, everybody else's stay, and a stopped run is completed."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartlens.plans import erasure
from cartlens.schema import EVENT_COLUMNS
from tests.conftest import as_tuples, event, events

DAY = 86400
ROWS = [event(0, user=1), event(1, user=2), event(1, user=2), event(40 * DAY, user=1), event(80 * DAY, user=3), event(80 * DAY, user=None)]


def ids(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "user_id bigint")


def left(spark, table):
    return sorted(map(str, as_tuples(erasure.stored_events(spark, table), EVENT_COLUMNS)))


def test_only_listed_users_go(spark, scratch):
    erasure.store_events(events(spark, ROWS, 2), scratch)
    found = erasure.erase_users(spark, scratch, ids(spark, 1, 1, 99, None))
    assert sorted(as_tuples(found)) == [("2024-01", 1, 1, 2), ("2024-02", 1, 1, 0), ("2024-03", 0, 0, 2)]
    assert left(spark, scratch) == sorted(str(r) for r in ROWS if r[7] != 1)
    everything = spark.read.option("recursiveFileLookup", True).schema("user_id bigint").parquet(scratch)
    assert everything.where("user_id = 1").count() == 0
    again = erasure.erase_users(spark, scratch, ids(spark, 1))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0 and again.count() == 2  # February is empty now
    assert left(spark, scratch) == sorted(str(r) for r in ROWS if r[7] != 1)


def test_a_stopped_run_is_completed(spark, scratch, monkeypatch):
    erasure.store_events(events(spark, ROWS, 2), scratch)
    complete, calls = erasure.complete_erasure, []

    def stop_before_replacing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        complete(*args)

    monkeypatch.setattr(erasure, "complete_erasure", stop_before_replacing)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_users(spark, scratch, ids(spark, 1))
    assert left(spark, scratch) == sorted(map(str, ROWS))
    complete(spark, scratch)
    assert left(spark, scratch) == sorted(str(r) for r in ROWS if r[7] != 1)


def test_remaining_rows_are_not_sorted_by_month(spark, scratch, monkeypatch):
    erasure.store_events(events(spark, ROWS, 2), scratch)
    partitioned = []  # Spark sorts the rows of each task before it writes them to partitions
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *names: partitioned.append(names) or self)
    erasure.erase_users(spark, scratch, ids(spark, 1))
    assert partitioned == []
    assert left(spark, scratch) == sorted(str(r) for r in ROWS if r[7] != 1)


def test_the_list_of_users_is_worked_out_once(spark, scratch):
    erasure.store_events(events(spark, ROWS, 2), scratch)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    erasure.erase_users(spark, scratch, ids(spark, 1, 2, 3).mapInArrow(count, "user_id bigint"))
    assert read.value == 3


def test_what_a_stopped_run_prepared_for_other_months_goes(spark, scratch, monkeypatch):
    erasure.store_events(events(spark, ROWS, 2), scratch)
    write = DataFrameWriter.parquet

    def stop_before_ready(self, path, *args, **options):
        if path.endswith("/ready"):
            raise KeyboardInterrupt
        write(self, path, *args, **options)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(DataFrameWriter, "parquet", stop_before_ready)
        erasure.erase_users(spark, scratch, ids(spark, 2))
    erasure.erase_users(spark, scratch, ids(spark, 1, 3))
    assert left(spark, scratch) == sorted(str(r) for r in ROWS if r[7] not in (1, 3))
    everything = spark.read.option("recursiveFileLookup", True).schema("user_id bigint").parquet(scratch)
    assert everything.where("user_id in (1, 3)").count() == 0


def test_an_empty_table_and_rows_without_time_or_user(spark, scratch):
    rows = [event(None, user=1), event(None, user=None), event(0, user=None, session=None), event(0, user=1), event(0, user=1)]
    for name, some in (("odd", rows), ("empty", [])):
        erasure.store_events(events(spark, some), f"{scratch}/{name}")
        found = erasure.erase_users(spark, f"{scratch}/{name}", ids(spark, 1, None))
        assert sorted(as_tuples(found)) == ([("2024-01", 1, 2, 1), ("undated", 1, 1, 1)] if some else [])
        assert left(spark, f"{scratch}/{name}") == sorted(str(r) for r in some if r[7] != 1)
