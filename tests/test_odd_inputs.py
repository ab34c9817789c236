"""Inputs that are easy to get wrong: odd quotes, bad files, late batches, tables stored as folders."""

import os

import pytest

from cartlens.operators import sales
from cartlens.plans.pipelines import ProductDimension
from cartlens.schema import EVENT_COLUMNS
from cartlens.sources import csv_lines
from cartlens.streaming import jobs
from tests.conftest import event, events

HEADER = ",".join(EVENT_COLUMNS)


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,"b,c",d', ["a", "b,c", "d"]),
        ('"ac"me,x', ['"ac"me', "x"]),
        ('ac"m,e",x', ['ac"m,e"', "x"]),
        ('"say ""hi""",', ['say "hi"', ""]),
        ('x,"never closed, at all', ["x", '"never closed, at all']),
        ('x,"' + "long, " * 50_000 + '"', ["x", "long, " * 50_000]),
    ],
)
def test_fields_of_lines_with_odd_quotes(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_lines.split_fields(df["line"])).head()[0] == fields


def test_a_file_with_a_bad_header_is_quarantined_whole(spark):
    lines = [("f.csv", i, text) for i, text in enumerate(["a,b", "1,2", "", "a,b"], 1)]
    kept, rejected = csv_lines.ingest_event_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert kept.count() == 0
    assert sorted(r["line_no"] for r in rejected.collect()) == [1, 2, 3, 4]


def test_a_missing_column_is_an_error_whatever_is_read(spark):
    lines = spark.createDataFrame([("f.csv", 1, "a,b"), ("f.csv", 2, "1,2")], "file_name string, line_no bigint, line string")
    for read in (lambda df: df.count(), lambda df: df.select("price").collect()):
        with pytest.raises(Exception, match="lacks an event column"):
            read(csv_lines.read_event_lines(lines))


def test_product_batches_count_in_any_order(spark, scratch):
    dim = ProductDimension(spark, scratch + "/dim")
    assert dim.merge(events(spark, [event(product=2)]), 2)
    assert dim.merge(events(spark, [event(product=1)]), 1)
    assert not dim.merge(events(spark, [event(product=3)]), 2)
    assert {r["product_id"] for r in dim.current().collect()} == {1, 2}


def test_the_daily_mean_is_not_rounded(spark):
    days = [event(t=86400 * d, kind="purchase", price=p) for d, p in enumerate(["10.00", "10.00", "10.01"])]
    assert sales.daily_sales_variability(events(spark, days)).head()["avg_sales"] == pytest.approx(30.01 / 3, abs=1e-12)


def test_streams_read_tables_stored_as_folders(spark, scratch):
    rows = events(spark, [event(t=i) for i in range(30)], partitions=3)
    rows.write.parquet(os.path.join(scratch, "shop_events.parquet"))
    assert jobs.stream_dedup_events(spark, scratch).count() == 30
