"""Reports after deliveries equal those over all events at once, however the files are delivered."""

import os

from cartlens.operators.prepare import drop_duplicate_events, fill_missing_labels
from cartlens.plans import pipelines, refresh, reports
from cartlens.schema import EVENT_COLUMNS

HEADER = ",".join(EVENT_COLUMNS)


def delivered(spark, files):
    """Made-up event files as (file_name, line_no, line)."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def line(day, hour, kind, product, user, price="5.00"):
    return f"2024-10-{day:02d} {hour:02d}:00:00 UTC,{kind},{product},10{product % 3},a.b,acme,{price},{user},s{user}-{day}"


def written(spark, run):
    return {r["report"]: sorted(map(str, spark.read.csv(r["path"], header=True).collect())) for r in run.collect()}


def test_reports_do_not_depend_on_deliveries(spark, scratch):
    days = {f"f{n}.csv": [line(d, h, k, p, u) for d in (n, n + 1) for h, k, p, u in
                          [(1, "view", 1, 7), (2, "cart", 1, 7), (3, "purchase", 1, 7), (4, "purchase", n, 8), (5, "purchase", 2, n)]] for n in (1, 2, 3)}
    days["f3.csv"] += [line(1, 9, "purchase", 2, 7, "9.50"), "not,an,event"]  # late, and one to reject
    lines = delivered(spark, days)
    steps = refresh.refresh_reports_on_delivery(lines, f"{scratch}/a", f"{scratch}/a-reports", files_per_delivery=1)
    found = written(spark, steps)
    assert len(found) == 8

    table = f"{scratch}/b"
    stored = pipelines.load_new_event_files(lines, table)
    everything = reports.run_insight_reports(spark, drop_duplicate_events(fill_missing_labels(stored)), f"{scratch}/b-reports", show=False)
    assert written(spark, everything) == found

    # A run that stopped after loading, then one that is given the same files again.
    after_stop = refresh.refresh_reports_on_delivery(lines, table, f"{scratch}/c-reports")
    assert written(spark, after_stop) == found
    assert refresh.changed_days(spark, table).count() == 0
    assert spark.read.parquet(f"{table}/quarantine").count() == 1
    assert os.path.isdir(f"{table}/totals/purchases")
