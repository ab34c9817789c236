"""Streams over landing files with late rows equal the batch results, across restarts."""

import datetime as dt
import pathlib

import pytest

from cartlens.operators import activity, prepare, sales, sessions, visits
from cartlens.schema import EVENT_COLUMNS
from cartlens.sources.csv_lines import ingest_event_lines
from cartlens.streaming import queries as q
from cartlens.streaming.sinks import EpochTable
from tests.conftest import as_tuples, event, events

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _land(spark, df, folder, name):
    tmp = f"{folder}/.staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    import glob
    import shutil

    (part,) = glob.glob(f"{tmp}/part-*.parquet")
    shutil.copy(part, f"{folder}/{name}.parquet")


def _batches(spark):
    """Three landing files; the last holds late rows, including one bridging two visits."""
    day = dt.datetime(2024, 3, 1, 10)
    first = [event(day + dt.timedelta(minutes=m), k, p, user=u, session=f"s{u}")
             for m, k, p, u in [(0, "view", 1, 1), (5, "cart", 1, 1), (50, "view", 2, 1), (1, "view", 3, 2)]]
    second = [event(day + dt.timedelta(days=1, minutes=m), k, p, user=u, session=f"t{u}")
              for m, k, p, u in [(0, "purchase", 1, 1), (3, "purchase", 2, 2), (3, "purchase", 2, 2)]]
    late = [event(day + dt.timedelta(minutes=28), "purchase", 9, user=1, session="s1"),
            event(day + dt.timedelta(minutes=5), "cart", 1, user=1, session="s1"),
            event(day - dt.timedelta(days=3), "view", 4, user=3, session=None)]
    return first, second, late


@pytest.fixture
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    import os

    os.makedirs(folder)
    return folder


def _run(start, stream, paths):
    query = start(stream, paths)
    query.awaitTermination()
    assert query.exception() is None


def test_aggregating_streams_equal_batch_results_across_restarts(spark, scratch, landing):
    first, second, late = _batches(spark)
    cases = {
        "hourly": (q.start_hourly_activity, q.read_hourly_activity, activity.hourly_activity),
        "daily": (q.start_daily_sales, q.read_daily_sales, sales.daily_sales_totals),
        "categories": (q.start_category_purchases, q.read_category_purchases,
                       lambda ev: sales.category_purchases(ev, None)),
        "sessions": (q.start_session_outcomes, q.read_session_outcomes, sessions.session_outcomes),
        "dedup": (q.start_dedup_events, q.read_dedup_events, prepare.drop_duplicate_events),
    }
    paths = {k: q.StreamPaths(f"{scratch}/{k}/out", f"{scratch}/{k}/ckpt") for k in cases}
    _land(spark, events(spark, first), landing, "b1")
    _land(spark, events(spark, second), landing, "b2")
    for name, (start, _, _) in cases.items():
        _run(start, q.parquet_stream(spark, landing), paths[name])
    # A restart on the same checkpoint picks up only the newly landed file.
    _land(spark, events(spark, late), landing, "b3")
    everything = events(spark, first + second + late)
    for name, (start, read, batch) in cases.items():
        _run(start, q.parquet_stream(spark, landing), paths[name])
        got = sorted(as_tuples(read(spark, paths[name])), key=str)
        want = sorted(as_tuples(batch(everything)), key=str)
        assert got == want, name


def test_new_events_are_compared_with_their_own_days_only(spark, scratch):
    table = EpochTable(scratch)
    stored = [event(0), event(None), event(0, user=None, session=None), event(2 * 86400)]
    q.append_new(table, events(spark, stored), 0)
    (other_day,) = pathlib.Path(scratch).glob("epoch=0/event_date=2024-01-03/*.parquet")
    (other_day.parent / f".{other_day.name}.crc").unlink()
    other_day.write_bytes(b"made up for this test: a file that can't be read as Parquet")
    again = [event(0), event(0), event(None), event(None, user=8), event(0, user=None, session=None), event(5), event(5)]
    q.append_new(table, events(spark, again), 1)
    fresh = table.read(spark).where("epoch = 1")
    assert sorted(as_tuples(fresh, EVENT_COLUMNS), key=str) == sorted([event(None, user=8), event(5)], key=str)
    q.append_new(table, events(spark, []), 2)
    assert table.read(spark).where("epoch = 2").count() == 0


def test_gap_visits_stream_merges_late_rows(spark, scratch, landing):
    first, second, late = _batches(spark)
    paths = q.StreamPaths(f"{scratch}/v/out", f"{scratch}/v/ckpt")
    for i, rows in enumerate((first, second, late)):
        _land(spark, events(spark, rows), landing, f"b{i}")
    gv = q.GapVisits(paths, lateness_seconds=14 * 24 * 3600)
    query = gv.start(q.parquet_stream(spark, landing))
    query.awaitTermination()
    got = sorted(as_tuples(gv.read(spark)))
    want = sorted(as_tuples(visits.sessionize_by_gap(events(spark, first + second + late))))
    assert got == want
    # The late purchase at minute 28 bridges the visits that began at minutes 0 and 50.
    assert [r for r in got if r[0] == 1][0][4] == 5


def test_gap_visits_close_once_past_the_watermark(spark, scratch, landing):
    t = dt.datetime(2024, 3, 1)
    rows1 = [event(t, user=1), event(t + dt.timedelta(minutes=10), user=1)]
    rows2 = [event(t + dt.timedelta(days=20), user=2)]
    _land(spark, events(spark, rows1), landing, "a")
    _land(spark, events(spark, rows2), landing, "b")
    gv = q.GapVisits(q.StreamPaths(f"{scratch}/w/out", f"{scratch}/w/ckpt"))
    query = gv.start(q.parquet_stream(spark, landing))
    query.awaitTermination()
    closed = as_tuples(gv.read(spark, include_open=False))
    assert [(r[0], r[1], r[4]) for r in closed] == [(1, 1, 2)]


def test_raw_file_stream_appends_each_distinct_valid_row_once(spark, data_root, scratch, landing):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_csv_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        _land(spark, lines.where(lines.file_name == name), landing, f"f{i}")
    ingest = q.EventFileIngest(q.StreamPaths(f"{scratch}/i/out", f"{scratch}/i/ckpt"))
    query = ingest.start(q.parquet_stream(spark, landing, LINES_SCHEMA))
    query.awaitTermination()
    valid, rejected = ingest_event_lines(lines)
    expected = prepare.drop_duplicate_events(prepare.fill_missing_labels(valid.select(*valid.columns[2:])))
    got = ingest.read(spark)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    assert spark.read.parquet(f"{scratch}/i/out/quarantine").count() == rejected.count()


def test_rows_twenty_days_late_still_count(spark, scratch, landing):
    t = dt.datetime(2024, 3, 25, 12)
    old = t - dt.timedelta(days=20)
    batches = [
        [event(old, "cart", user=1, session="a"), event(old + dt.timedelta(minutes=50), user=1, session="a")],
        [event(t, user=2, session="b")],
        [event(t, user=2, session="b"), event(old + dt.timedelta(minutes=25), "purchase", user=1, session="a"),
         event(old, "cart", user=1, session="a")],
    ]
    visit_stream = q.GapVisits(q.StreamPaths(f"{scratch}/v/out", f"{scratch}/v/ckpt"))
    sess, dedup = (q.StreamPaths(f"{scratch}/{n}/out", f"{scratch}/{n}/ckpt") for n in ("s", "d"))
    for i, rows in enumerate(batches):
        _land(spark, events(spark, rows), landing, f"b{i}")
        _run(q.start_session_outcomes, q.parquet_stream(spark, landing), sess)
        _run(q.start_dedup_events, q.parquet_stream(spark, landing), dedup)
        visit_stream.start(q.parquet_stream(spark, landing)).awaitTermination()
    everything = events(spark, sum(batches, []))
    for got, want in (
        (q.read_session_outcomes(spark, sess), sessions.session_outcomes(everything)),
        (q.read_dedup_events(spark, dedup), prepare.drop_duplicate_events(everything)),
        (visit_stream.read(spark), visits.sessionize_by_gap(everything)),
    ):
        assert sorted(as_tuples(got), key=str) == sorted(as_tuples(want), key=str)
    assert visit_stream.late_events(spark).count() == 2


def test_lines_wait_for_their_files_header(spark, scratch, landing):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    row = "2024-10-01 09:15:04 UTC,view,%d,2,a.b,acme,1.50,7,s"
    landed = [[("f", 2, row % 1)], [("g", 2, row % 9)], [("f", 1, header), ("f", 3, row % 2)]]
    ingest = q.EventFileIngest(q.StreamPaths(f"{scratch}/i/out", f"{scratch}/i/ckpt"))
    for i, rows in enumerate(landed):
        _land(spark, spark.createDataFrame(rows, LINES_SCHEMA), landing, f"f{i}")
        ingest.start(q.parquet_stream(spark, landing, LINES_SCHEMA)).awaitTermination()
    assert sorted(r.product_id for r in ingest.read(spark).collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch}/i/out/quarantine").count() == 0
