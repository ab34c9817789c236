"""Jobs that write datasets and reports: overwrite, reruns and incremental loads."""

import os

from pyspark.sql import functions as F

from cartlens.operators import prepare, sales
from cartlens.plans import pipelines, reports
from cartlens.schema import EVENT_COLUMNS
from cartlens.sources import files
from cartlens.sources.csv_lines import ingest_event_lines, read_event_lines
from tests.conftest import event, events


def test_write_events_replaces_what_was_there(spark, scratch):
    path = f"{scratch}/events"
    files.write_events(events(spark, [event(i) for i in range(5)]), path)
    second = events(spark, [event(100, brand=None)])
    assert files.write_events(second, path) == path
    back = files.read_events(spark, path)
    assert back.exceptAll(second).count() == 0 and back.count() == 1


def test_write_report_overwrites_headed_csv(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    path = files.write_report(df, scratch, "demo", show=False)
    files.write_report(df.limit(1), scratch, "demo", show=False)
    assert path == f"{scratch}/results/demo"
    assert [tuple(r) for r in files.read_report(spark, path).collect()] == [("a", "1")]


def test_insight_run_writes_eight_reports_and_reruns_identically(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    first = {r.report: (r.path, r.rows) for r in reports.run_insight_reports(spark, ev, scratch, show=False).collect()}
    assert list(first) == [s.name for s in reports.INSIGHT_REPORTS]
    for spec in reports.INSIGHT_REPORTS:
        path, rows = first[spec.name]
        assert os.path.isdir(path) and rows == spec.compute(ev).count()
        assert files.read_report(spark, path).count() == rows
    content = files.read_report(spark, first["hourly_activity"][0]).collect()
    again = {r.report: r.rows for r in reports.run_insight_reports(spark, ev, scratch, show=False).collect()}
    assert again == {k: v[1] for k, v in first.items()}
    assert files.read_report(spark, first["hourly_activity"][0]).collect() == content


def test_earlier_reports_and_session_report(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = reports.run_earlier_reports(spark, ev, scratch, show=False).collect()
    assert [r.report for r in out] == ["product_conversion", "busiest_days", "category_purchases", "brand_share",
                                       "weekday_intensity"]
    hist = reports.session_analysis_report(ev, f"{scratch}/s", show=False)
    assert os.path.isdir(f"{scratch}/s/sessions") and os.path.isdir(f"{scratch}/s/results/session_duration_histogram")
    assert hist.count() > 0


def test_prepare_event_sample_reports_raw_rows(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_csv_lines.parquet")
    valid, _ = ingest_event_lines(lines)
    path, raw_rows = pipelines.prepare_event_sample(lines, f"{scratch}/sample", 0.3, seed=2)
    assert raw_rows == valid.count()
    sample = spark.read.parquet(path)
    clean = prepare.fill_missing_labels(prepare.drop_duplicate_events(valid.select(*EVENT_COLUMNS)))
    assert sample.exceptAll(clean).count() == 0
    first_count = sample.count()
    path2, _ = pipelines.prepare_event_sample(lines, f"{scratch}/sample", 0.3, seed=2)
    assert spark.read.parquet(path2).count() == first_count


def test_incremental_file_loads_do_not_depend_on_batching(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_csv_lines.parquet")
    one = pipelines.load_new_event_files(lines, f"{scratch}/a", files_per_batch=1)
    all_at_once = pipelines.load_new_event_files(lines, f"{scratch}/b", files_per_batch=10)
    valid, _ = ingest_event_lines(lines)
    expected = prepare.drop_duplicate_events(prepare.fill_missing_labels(valid.select(*EVENT_COLUMNS)))
    for table in (one, all_at_once):
        assert table.count() == expected.count()
        assert table.exceptAll(expected).count() == 0
    # Files already logged are skipped; a rerun adds nothing.
    again = pipelines.load_new_event_files(lines, f"{scratch}/a", files_per_batch=1)
    assert again.count() == expected.count()


def test_a_batch_stored_but_not_logged_is_not_added_twice(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_csv_lines.parquet")
    table = f"{scratch}/t"
    pipelines.load_new_event_files(lines, table, files_per_batch=1)
    logged = spark.read.parquet(f"{table}/loaded_files")
    last = logged.agg(F.max("batch_id")).first()[0]
    # Simulate a stop after the last batch's rows were stored but before it was logged.
    logged.where(F.col("batch_id") < last).write.mode("overwrite").parquet(f"{scratch}/log-copy")
    spark.read.parquet(f"{scratch}/log-copy").write.mode("overwrite").parquet(f"{table}/loaded_files")
    before = spark.read.parquet(f"{table}/events").count()
    rejected = spark.read.parquet(f"{table}/quarantine").count()
    after = pipelines.load_new_event_files(lines, table, files_per_batch=1).count()
    assert after == before
    assert spark.read.parquet(f"{table}/quarantine").count() == rejected == ingest_event_lines(lines)[1].count()


def test_product_dimension_matches_one_pass_whatever_the_batches(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet").withColumn("k", F.monotonically_increasing_id() % 3)
    batches = [(n + 1, ev.where(F.col("k") == i).drop("k")) for n, i in enumerate((2, 0, 1))]
    table = pipelines.upsert_product_batches(spark, batches, f"{scratch}/dim")
    single = pipelines.product_state_of_events(ev.drop("k"))
    assert table.count() == single.count()
    assert table.exceptAll(single).count() == 0
    dim = pipelines.ProductDimension(spark, f"{scratch}/dim")
    assert dim.merge(batches[0][1], 1) is False
    assert dim.merge(batches[0][1], 4) is True
    assert dim.current().exceptAll(single).count() == 0


def test_monthly_extract_export_writes_one_folder_per_month(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = pipelines.monthly_extract_export(ev, f"{scratch}/x", n=50)
    months = sorted(d for d in os.listdir(f"{scratch}/x") if d.startswith("part_month="))
    assert months == ["part_month=2024-10", "part_month=2024-11", "part_month=2024-12"]
    assert out.count() == 150
    assert out.exceptAll(prepare.monthly_extract(ev, 50)).count() == 0


def test_split_layout_round_trip_and_reports(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    facts, products = pipelines.split_layout_export(ev, f"{scratch}/split")
    assert facts.count() == ev.count()
    out = pipelines.split_layout_reports(facts, products, f"{scratch}/rep", show=False).collect()
    assert len(out) == 8
    rebuilt = spark.read.parquet(f"{scratch}/rep/events")
    assert out[0].rows == sales.top_categories(rebuilt).count()


def test_reports_rolled_up_from_stored_aggregates_equal_the_direct_operators(spark, odd, scratch):
    from cartlens.operators import activity

    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    stored = reports.ReportInputs(ev).stored(f"{scratch}/shared")
    direct = {
        "top_categories": sales.top_categories,
        "hourly_activity": activity.hourly_activity,
        "repeat_purchases": sales.repeat_purchases,
        "monthly_product_sales": sales.monthly_product_sales,
        "daily_sales_variability": sales.daily_sales_variability,
        "top_sales_days": sales.top_sales_days,
        "weekday_activity": activity.weekday_activity,
        "price_variation": sales.price_variation,
        "product_conversion": sales.product_conversion,
        "busiest_days": activity.busiest_days,
        "category_purchases": sales.category_purchases,
        "brand_share": activity.brand_share,
        "weekday_intensity": activity.weekday_intensity,
    }
    def close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
        return a == b

    for spec in (*reports.INSIGHT_REPORTS, *reports.EARLIER_REPORTS):
        got, want = spec.compute(stored).collect(), direct[spec.name](ev).collect()
        assert len(got) == len(want), spec.name
        for g, w in zip(got, want):
            assert all(close(a, b) for a, b in zip(g, w)), (spec.name, g, w)


def _write_csv_files(spark, lines, folder):
    """Write a raw lines table back out as one CSV file per file name (made-up event rows)."""
    os.makedirs(folder, exist_ok=True)
    for name in sorted(r.file_name for r in lines.select("file_name").distinct().collect()):
        body = [r.line for r in lines.where(lines.file_name == name).orderBy("line_no").collect()]
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")


def test_reports_from_raw_csv_files(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_csv_lines.parquet")
    _write_csv_files(spark, lines, f"{scratch}/raw")
    typed = files.read_events_csv(spark, f"{scratch}/raw")
    # Read from files or from the lines table, the lenient scan keeps the same rows.
    named = typed.withColumn("file_name", F.element_at(F.split("file_name", "/"), -1))
    assert sorted(named.collect()) == sorted(read_event_lines(lines).collect())
    path, raw_rows = pipelines.prepare_event_files(spark, f"{scratch}/raw", fraction=0.5, seed=4)
    assert path == f"{scratch}/raw/sample" and raw_rows == ingest_event_lines(lines)[0].count()
    out = pipelines.run_reports(spark, f"{scratch}/raw", prepared=False, dest=f"{scratch}/out", show=False)
    assert [r.report for r in out.collect()] == [s.name for s in reports.INSIGHT_REPORTS]
    again = pipelines.run_reports(spark, f"{scratch}/out/sample", dest=f"{scratch}/out2", show=False)
    assert again.count() == 8


def test_previewed_reports_still_count_every_written_row(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = {r.report: r.rows for r in reports.run_earlier_reports(spark, ev, scratch, show=True).collect()}
    for spec in reports.EARLIER_REPORTS:
        assert out[spec.name] == spec.compute(ev).count()
    hourly = reports.write_counted(sales.daily_sales_totals(ev), scratch, "daily", preview=3, show=True)
    assert hourly[1] == sales.daily_sales_totals(ev).count() > 3


def test_prepared_events_read_back_from_csv(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    ev.write.option("header", True).csv(f"{scratch}/csv")
    back = files.read_events(spark, f"{scratch}/csv", fmt="csv", pattern="*.csv")
    assert back.count() == ev.count()
    assert back.exceptAll(ev).count() == 0


def test_session_report_equals_the_direct_histogram(spark, odd, scratch):
    from cartlens.operators import sessions

    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    written = reports.session_analysis_report(ev, f"{scratch}/sr", show=False).collect()
    assert written == sessions.session_duration_histogram(ev).collect()
    stored = spark.read.parquet(f"{scratch}/sr/sessions")
    assert stored.count() == sessions.session_outcomes(ev).count()


def test_text_survives_csv_exports(spark, scratch):
    brands = [" Acme ", "", None, 'say "hi", all', "back\\slash"]
    ev = events(spark, [event(i, product=i, brand=b) for i, b in enumerate(brands)])
    _, products = pipelines.split_layout_export(ev, f"{scratch}/split")
    assert [r.brand for r in products.orderBy("id").collect()] == brands
    extract = pipelines.monthly_extract_export(ev, f"{scratch}/extract")
    assert [r.brand for r in extract.orderBy("product_id").collect()] == brands


def test_written_reports_hold_the_computed_text(spark, odd, scratch):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    written = reports.run_insight_reports(spark, ev, scratch).collect()
    inputs = reports.ReportInputs(ev)
    computed = {spec.name: spec.display(inputs) for spec in reports.INSIGHT_REPORTS}
    assert len(written) == len(computed) == 8
    for row in written:
        want = [tuple(None if v is None else str(v) for v in r) for r in computed[row.report].collect()]
        assert [tuple(r) for r in files.read_report(spark, row.path).collect()] == want, row.report
