"""Profiles of a table and the error bounds of the estimating jobs."""

import math

from pyspark.sql import functions as F

from cartlens.operators import approx, profiling, sessions
from cartlens.operators.sales import purchases
from cartlens.plans import reports
from cartlens.schema import EVENT_SCHEMA
from tests.conftest import as_tuples, event, events


def test_profile_of_a_small_table(spark):
    rows = [event(0, brand=None), event(0, brand=None), event(5, code=None, price="3.00")]
    ov = profiling.profile_overview(events(spark, rows)).collect()[0]
    assert (ov.rows, ov.columns, ov.missing_cells, ov.duplicate_rows, ov.numeric_columns) == (3, 9, 3, 1, 4)
    assert ov.missing_share == 3 / 27
    # Fixed-width cells count 8 bytes, strings their UTF-8 length: "view", "a.b", "acme", "s1".
    fixed = 5 * 8 * 3
    text = 3 * (4 + 2) + 2 * 3 + 1 * 4
    assert ov.size_bytes == fixed + text
    missing = {r.column_name: (r.position, r.missing) for r in profiling.profile_missing(events(spark, rows)).collect()}
    assert missing["brand"] == (6, 2) and missing["category_code"] == (5, 1) and missing["event_time"] == (1, 0)


def test_profile_report_reads_its_table_three_times(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [event(0, brand=None), event(0, brand=None), event(None, code="", user=None, session=None), event(5, price="3.00")]
    table = events(spark, rows)
    report = reports.data_profile_report(table.mapInArrow(count, EVENT_SCHEMA), scratch, show=False)
    assert as_tuples(report) == as_tuples(profiling.data_profile(table))
    written = spark.read.option("header", True).csv(f"{scratch}/results/profile_overview")
    assert [str(v) for v in written.first()] == [str(v) for v in profiling.profile_overview(table).first()]
    assert read.value == 3 * len(rows)


def test_measures_that_are_not_asked_for_are_not_computed(spark):
    overview = profiling.profile_overview(events(spark, [event()]))
    assert "skewness" not in overview._jdf.queryExecution().optimizedPlan().toString()


def test_profiles_of_an_empty_table(spark):
    table = events(spark, [])
    assert as_tuples(profiling.profile_overview(table)) == [(0, 9, 0, None, 0, 0, 4, 5)]
    assert {r[2:] for r in as_tuples(profiling.data_profile(table))} == {(0, None, 0, None, False, False)}


def test_skewness_is_null_for_a_constant_column(spark):
    rows = [event(i, price="2.00", user=i) for i in range(5)]
    dist = {r.column_name: r for r in profiling.profile_distribution(events(spark, rows)).collect()}
    assert dist["price"].skewness is None and dist["price"].is_skewed is False
    assert dist["user_id"].skewness == 0.0
    assert dist["event_type"].high_cardinality is False and dist["event_type"].skewness is None


def test_estimates_stay_within_their_bounds(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    exact = {r.column_name: r.distinct_values for r in profiling.profile_distribution(ev).collect()}
    for r in approx.approx_profile_distribution(ev).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]
    months = ev.groupBy(F.date_format("event_time", "yyyy-MM").alias("m")).agg(F.countDistinct("user_id").alias("n"))
    truth = {r.m: r.n for r in months.collect()}
    for r in approx.approx_distinct_users_by_month(ev).collect():
        assert abs(r.approx_users - truth[r.month]) <= 0.05 * truth[r.month]


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_quantiles_are_observed_values_near_their_rank(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    per = sessions.session_outcomes(ev).where("session_duration_seconds is not null")
    durations = {}
    for r in per.collect():
        durations.setdefault(r.session_type, []).append(r.session_duration_seconds)
    for r in approx.approx_session_duration_quantiles(ev).collect():
        vals = durations[r.session_type]
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)
    prices = {}
    for r in purchases(ev).select("category_id", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r.category_id, []).append(r.p)
    for r in approx.approx_price_quantiles_by_category(ev).collect():
        assert r.purchases == len(prices[r.category_id])
        assert _rank_ok(prices[r.category_id], 0.5, r.median_price)
        assert _rank_ok(prices[r.category_id], 0.9, r.p90_price)


def test_top_viewed_products_cover_the_threshold(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    views = ev.where("event_type = 'view'").groupBy("product_id").count().collect()
    total = sum(r["count"] for r in views)
    got = {r.product_id: r.approx_views for r in approx.approx_top_viewed_products(ev).collect()}
    for r in views:
        if r["count"] >= 0.01 * total:
            assert r.product_id in got
        if r.product_id in got:
            assert r["count"] >= 0.009 * total and abs(got[r.product_id] - r["count"]) <= 0.001 * total


def test_daily_active_user_estimates_within_five_percent(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet").where("event_time is not null")
    exact = {
        r.d: (r.users, r.sessions)
        for r in ev.groupBy(F.to_date("event_time").alias("d"))
        .agg(F.countDistinct("user_id").alias("users"), F.countDistinct("user_session").alias("sessions"))
        .collect()
    }
    got = approx.approx_daily_active_users(ev).collect()
    assert [r.date for r in got] == sorted(exact)
    for r in got:
        users, sessions_ = exact[r.date]
        assert abs(r.approx_users - users) <= 0.05 * users
        assert abs(r.approx_sessions - sessions_) <= 0.05 * max(sessions_, 1)


def test_profile_distribution_estimates_on_request(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    exact = {r.column_name: r for r in profiling.profile_distribution(ev).collect()}
    for r in profiling.profile_distribution(ev, approx=True).collect():
        e = exact[r.column_name]
        assert abs(r.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values
        assert r.skewness == e.skewness
