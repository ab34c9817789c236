"""Cleaning, sampling, extracts and the split layout."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cartlens.operators import prepare
from cartlens.schema import EVENT_COLUMNS
from tests.conftest import as_tuples, event, events


def test_dedupe_then_fill_can_leave_equal_rows(spark):
    rows = [event(0, brand=None), event(0, brand=None), event(0, brand="unknown")]
    out = prepare.fill_missing_labels(prepare.drop_duplicate_events(events(spark, rows)))
    assert sorted(r.brand for r in out.collect()) == ["unknown", "unknown"]


def test_dedupe_and_fill_are_idempotent(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    once = prepare.drop_duplicate_events(ev)
    assert once.subtract(prepare.drop_duplicate_events(once)).count() == 0
    assert once.count() == prepare.drop_duplicate_events(once).count()
    filled = prepare.fill_missing_labels(ev)
    assert filled.exceptAll(prepare.fill_missing_labels(filled)).count() == 0
    assert filled.where(F.col("brand").isNull() | F.col("category_code").isNull()).count() == 0


def test_fill_keeps_empty_strings(spark):
    out = prepare.fill_missing_labels(events(spark, [event(0, brand="", code=" ")])).collect()
    assert (out[0].brand, out[0].category_code) == ("", " ")


def _sample_bounds(n, f):
    half = 4 * math.sqrt(f * (1 - f) * n) + 1
    return f * n - half, f * n + half


def test_seeded_sample_ignores_partitioning_and_keeps_copies_independent(spark):
    rows = [event(i % 50, product=i % 7, user=i % 11) for i in range(3000)]
    one = prepare.sample_events(events(spark, rows, partitions=1), 0.3, seed=5)
    seven = prepare.sample_events(events(spark, rows, partitions=7), 0.3, seed=5)
    a, b = sorted(as_tuples(one)), sorted(as_tuples(seven))
    assert a == b
    low, high = _sample_bounds(3000, 0.3)
    assert low <= len(a) <= high
    # 3000 rows but only 3850 distinct-value slots: many rows are repeated, and
    # repeated rows must not be kept or dropped all together.
    copies = events(spark, [event(0)] * 400)
    kept = prepare.sample_events(copies, 0.5, seed=1).count()
    assert 0 < kept < 400


def test_sample_of_odd_table_is_a_sub_multiset(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    s = prepare.sample_events(ev, 0.1, seed=3)
    n = ev.count()
    low, high = _sample_bounds(n, 0.1)
    assert low <= s.count() <= high
    assert s.exceptAll(ev).count() == 0


def test_session_sample_keeps_whole_sessions(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    s = prepare.session_sample(ev, 0.2, seed=9)
    kept = s.select("user_session").distinct()
    whole = ev.join(kept, ev.user_session.eqNullSafe(kept.user_session), "left_semi")
    assert whole.count() == s.count()
    sessions = ev.select("user_session").distinct().count()
    low, high = _sample_bounds(sessions, 0.2)
    assert low <= kept.count() <= high
    again = prepare.session_sample(ev.repartition(5), 0.2, seed=9)
    assert again.exceptAll(s).count() == 0 and s.exceptAll(again).count() == 0


def test_prepare_samples_distinct_filled_rows(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = prepare.prepare_events(ev, 0.3, seed=11)
    clean = prepare.fill_missing_labels(prepare.drop_duplicate_events(ev))
    assert out.exceptAll(clean).count() == 0
    m = prepare.drop_duplicate_events(ev).count()
    low, high = _sample_bounds(m, 0.3)
    assert low <= out.count() <= high


def test_monthly_extract_orders_by_session_and_cuts_each_month(spark):
    rows = [event(dt.datetime(2024, 1, 1 + i % 20), session=f"s{i % 9}", product=i) for i in range(60)]
    rows += [event(dt.datetime(2024, 2, 3), session=None, product=99)]
    out = prepare.monthly_extract(events(spark, rows), n=25).collect()
    jan = [r for r in out if r.month == "2024-01"]
    assert [r.position for r in jan] == list(range(1, 26)) or sorted(r.position for r in jan) == list(range(1, 26))
    ordered = sorted(jan, key=lambda r: r.position)
    keys = [(r.user_session, r.event_time, r.product_id) for r in ordered]
    assert keys == sorted(keys)
    assert [(r.month, r.position, r.user_session) for r in out if r.month == "2024-02"] == [("2024-02", 1, None)]


def test_monthly_extract_above_the_default_group_limit(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = prepare.monthly_extract(ev, n=3000)
    counts = {r.month: r["count"] for r in out.groupBy("month").count().collect()}
    assert set(counts.values()) == {3000}


def test_split_then_attach_restores_every_row(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    facts, products = prepare.split_events(ev)
    assert facts.count() == ev.count()
    assert products.count() == ev.select("product_id", "category_id", "category_code", "brand").distinct().count()
    rebuilt = prepare.attach_products(facts, products)
    assert rebuilt.count() == ev.count()
    assert rebuilt.select(*EVENT_COLUMNS).columns == list(EVENT_COLUMNS)


def test_attach_takes_the_greatest_catalog_row_and_keeps_unknown_ids(spark):
    facts = spark.createDataFrame(
        [("view", "2024-10-01T09:15:04.000-06:00", 1, "s", 5, 1.5), ("cart", "junk", 2, "s", 6, 2.0)],
        "event_type string, date_time string, user_id bigint, user_session string, product_id bigint, price double",
    )
    catalog = spark.createDataFrame(
        [(5, 10, None, "b"), (5, 10, "x", None), (5, 9, "z", "z"), (5, 10, "x", None)],
        "id bigint, category_id bigint, category_code string, brand string",
    )
    out = sorted(as_tuples(prepare.attach_products(facts, catalog)), key=lambda r: r[2])
    assert out[0][:6] == (dt.datetime(2024, 10, 1, 15, 15, 4), "view", 5, 10, "x", None)
    assert out[1][0] is None and out[1][3:6] == (None, None, None)


def test_unseeded_sample_is_a_sub_multiset_of_about_the_fraction(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    s = prepare.sample_events(ev, 0.2)
    low, high = _sample_bounds(ev.count(), 0.2)
    assert low <= s.count() <= high
    assert s.exceptAll(ev).count() == 0


def test_seeded_sample_of_a_row_repeated_over_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(prepare, "_COPY_CHUNK", 7)
    rows = [event(0)] * 300 + [event(i) for i in range(1, 40)]
    a = sorted(as_tuples(prepare.sample_events(events(spark, rows, partitions=1), 0.4, seed=8)))
    b = sorted(as_tuples(prepare.sample_events(events(spark, rows, partitions=6), 0.4, seed=8)))
    assert a == b
    kept_copies = sum(1 for r in a if r == event(0))
    low, high = _sample_bounds(300, 0.4)
    assert low <= kept_copies <= high
