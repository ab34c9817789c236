"""Shopper scores, pseudonyms and schema-bound CSV scans on the shared tables and small made-up rows."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators import prepare, shoppers
from cartlens.plans import jobs
from cartlens.sources.csv_lines import read_lines_with_schema


def _chance(rows, value):
    """Chance that a buyer's value is above a non-buyer's; equal values count half."""
    import numpy as np

    values, bought = np.array([value(r) for r in rows], float), np.array([r.bought for r in rows])
    no = np.sort(values[~bought])
    yes = values[bought]
    return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scores_rank_buyers_as_well_as_activity_does(spark, data_root, folder):
    ev = jobs.shop_events(spark, f"{data_root}/{folder}")
    earlier = ev.where("event_time < '2024-12-01'").groupBy("user_id").agg(F.count("*").alias("n"))
    rows = shoppers.next_month_buyers(ev).join(earlier, "user_id", "full").collect()
    assert all(r.n and 0 <= r.score <= 1 for r in rows)
    assert _chance(rows, lambda r: r.score) >= _chance(rows, lambda r: r.n) - 0.01


def test_latest_month_changes_no_score(spark, data_root):
    ev = jobs.shop_events(spark, f"{data_root}/sf0.01")
    fewer = ev.where("event_time < '2024-12-01' or user_id % 7 = 0")
    a, b = ({r.user_id: r.score for r in shoppers.next_month_buyers(e).collect()} for e in (ev, fewer))
    assert a == pytest.approx(b)


def test_pseudonyms_are_keyed_digests(spark, data_root):
    ev = jobs.shop_events(spark, f"{data_root}/odd")
    secret = b"made up for this test"
    rows = prepare.pseudonymise(ev, secret).collect()
    want = [hmac.new(secret, f"user:{r.user_id}".encode(), hashlib.sha256).hexdigest() for r in ev.collect()]
    assert sorted(r.user_pseudonym for r in rows) == sorted(want)
    assert sum(r.session_pseudonym is None for r in rows) == ev.where("user_session is null").count()


def test_lines_with_a_schema(spark):
    # Made-up lines: columns in another order, quotes, a repeated header, a blank and a short line.
    lines = ["b,x,a", '" p ""q"" ",1,12', "b,x,a", "", " r ,,x1", "s"]
    table = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    schema = T.StructType.fromDDL("a bigint, b string")
    got = read_lines_with_schema(table, schema).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("f", 2, 12, ' p "q" '), ("f", 5, None, " r "), ("f", 6, None, "s")]
    with pytest.raises(Exception, match="no column c in f"):
        read_lines_with_schema(table, T.StructType.fromDDL("c string")).collect()
