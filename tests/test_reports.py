"""Report semantics on small hand-built logs, including ties, nulls and empty inputs."""

import datetime as dt
import decimal

import pytest

from cartlens.operators import activity, sales
from cartlens.plans.reports import format_report
from tests.conftest import event, events

D = decimal.Decimal


def test_product_moved_category_is_reported_once_per_category(spark):
    ev = events(spark, [event(0, "purchase", 1, 10, price="10.00"), event(60, "purchase", 1, 20, price="10.00")])
    monthly = sales.monthly_product_sales(ev).collect()
    assert [(r.category_id, r.month_total) for r in monthly] == [(10, D("10.00")), (20, D("10.00"))]
    spread = sales.price_variation(ev).collect()
    assert [(r.category_id, r.total_sales) for r in spread] == [(10, D("10.00")), (20, D("10.00"))]


def test_top_categories_keeps_tied_best_products_in_key_order(spark):
    rows = [event(i, "purchase", p, 5, price="1.00") for i, p in enumerate([2, 1, 2, 1])]
    rows.append(event(9, "purchase", 3, 5, price="96.00"))
    out = sales.top_categories(events(spark, rows)).collect()
    assert [r.best_selling_product_id for r in out] == [1, 2]
    assert all(r.count_purchase_category == 5 and r.count_purchase_product == 2 for r in out)
    assert all(r.category_sales_per == pytest.approx(0.02) for r in out)
    assert out[0].sales_category == D("100.00")


def test_top_categories_one_row_per_code_and_limit_counts_rows(spark):
    rows = [event(0, "purchase", 1, 5, code="x"), event(1, "purchase", 1, 5, code=None)]
    rows += [event(2 + i, "purchase", 9, 6 + i) for i in range(12)]
    out = sales.top_categories(events(spark, rows), n=3).collect()
    assert [(r.category_id, r.category_code) for r in out] == [(5, None), (5, "x"), (6, "a.b")]


def test_zero_revenue_and_unviewed_products_give_null_ratios(spark):
    ev = events(spark, [event(0, "purchase", 1, 5, price="0.00"), event(5, "purchase", 2, 6, price="3.00")])
    cats = {r.category_id: r.category_sales_per for r in sales.top_categories(ev).collect()}
    assert cats[5] is None and cats[6] == 1.0
    conv = sales.product_conversion(ev).collect()
    assert all(r.sales_views_relation is None for r in conv)


def test_views_only_give_counts_no_repeats_and_null_statistics(spark):
    ev = events(spark, [event(i, "view") for i in range(3)])
    hours = activity.hourly_activity(ev).collect()
    assert [(r.hour, r.total_views, r.total_cart, r.total_purchase, r.total_interactions) for r in hours] == [
        (12, 3, 0, 0, 3)
    ]
    assert sales.repeat_purchases(ev).count() == 0
    (stats,) = sales.daily_sales_variability(ev).collect()
    assert all(v is None for v in stats)


def test_months_are_keyed_by_year_and_sorted_in_time(spark):
    times = [dt.datetime(2024, 1, 5), dt.datetime(2023, 2, 5), dt.datetime(2023, 1, 5)]
    ev = events(spark, [event(t, "purchase") for t in times])
    months = [r.month for r in sales.monthly_product_sales(ev).collect()]
    assert months == ["2023-01", "2023-02", "2024-01"]


def test_repeat_purchase_bands(spark):
    rows = []
    for user, sessions in enumerate([1, 2, 15, 16, 30, 31]):
        for s in range(sessions):
            rows.append(event(user * 1000 + s, "purchase", 42, user=user, session=f"u{user}-s{s}"))
    rows.append(event(999_000, "purchase", 42, user=0, session="u0-s0"))
    (r,) = sales.repeat_purchases(events(spark, rows)).collect()
    assert (r.users_2_15, r.users_16_30, r.users_over_30, r.total_recurrence, r.rank) == (2, 2, 1, 5, 1)


def test_repeat_purchases_counts_a_null_session_once(spark):
    rows = [event(0, "purchase", session=None), event(10, "purchase", session=None), event(20, "purchase", session="x")]
    (r,) = sales.repeat_purchases(events(spark, rows)).collect()
    assert r.users_2_15 == 1


def test_weekday_activity_counts_active_instants(spark):
    monday = dt.datetime(2024, 1, 1, 9)
    rows = [event(monday) for _ in range(3)] + [event(monday + dt.timedelta(seconds=5))]
    (r,) = activity.weekday_activity(events(spark, rows)).collect()
    assert (r.day, r.view_count, r.view_avg, r.total_events, r.purchase_avg) == ("Monday", 2, 2.0, 4, None)
    (d,) = activity.weekday_activity(events(spark, rows), grain="day").collect()
    assert (d.view_count, d.view_avg) == (1, 4.0)


def test_weekday_average_rounds_half_up(spark):
    monday = dt.datetime(2024, 1, 1, 9)
    # 201 events over 200 instants: 1.005 rounds up to 1.01.
    rows = [event(monday + dt.timedelta(seconds=i)) for i in range(200)] + [event(monday)]
    (r,) = activity.weekday_activity(events(spark, rows)).collect()
    assert r.view_avg == 1.01


def test_daily_variability_and_top_days(spark):
    rows = [
        event(dt.datetime(2024, 1, 1, 10), "purchase", price="10.00"),
        event(dt.datetime(2024, 1, 2, 10), "purchase", price="20.00"),
        event(dt.datetime(2024, 1, 3, 10), "purchase", price="30.00"),
        event(dt.datetime(2024, 1, 4, 10), "view", price="999.00"),
    ]
    ev = events(spark, rows)
    (s,) = sales.daily_sales_variability(ev).collect()
    assert (s.avg_sales, s.range_sales, s.stddev, s.coefficient_var) == (20.0, D("20.00"), 10.0, 0.5)
    top = sales.top_sales_days(ev).collect()
    assert [r.date for r in top] == [dt.date(2024, 1, 3), dt.date(2024, 1, 2), dt.date(2024, 1, 1)]
    assert (top[0].deviation, top[0].deviation_per) == (10.0, 0.5)


def test_price_variation_weighs_distinct_prices_once(spark):
    rows = [event(i, "purchase", price=p) for i, p in enumerate(["10.00", "10.00", "10.00", "20.00"])]
    (r,) = sales.price_variation(events(spark, rows)).collect()
    assert r.total_sales == D("50.00") and r.avg_price == 15.0 and r.range_price == D("10.00")
    assert r.stddev_price == pytest.approx(7.0710678)
    (single,) = sales.price_variation(events(spark, rows[:1])).collect()
    assert single.stddev_price is None and single.coefficient_var is None


def test_brand_share_skips_unknown_but_keeps_it_in_the_total(spark):
    rows = [event(i, brand=b) for i, b in enumerate(["a", "a", None, "unknown", "B", "a"])]
    out = activity.brand_share(events(spark, rows)).collect()
    assert [(r.brand, r.interactions, r.percentage) for r in out] == [("a", 3, 50.0), ("B", 1, 16.67)]


def test_carted_not_purchased(spark):
    rows = [
        event(0, "cart", 1, user=1),
        event(1, "cart", 1, user=1),
        event(2, "cart", 1, user=2),
        event(3, "cart", 2),
        event(4, "purchase", 2),
        event(5, "view", 3),
    ]
    out = sales.carted_not_purchased(events(spark, rows)).collect()
    assert [(r.product_id, r.cart_events, r.cart_users) for r in out] == [(1, 3, 2)]


def test_currency_and_share_formatting(spark):
    df = spark.createDataFrame(
        [(D("0.125"), 0.1234, 1234), (D("0.135"), None, 5), (D("-1234.5"), 1.0, 0), (None, 0.5, None)],
        "m decimal(10,3), s double, c bigint",
    )
    out = format_report(df, currency=["m"], percent=["s"], counts=["c"]).collect()
    assert [r.m for r in out] == ["$ 0.12", "$ 0.14", "$ -1,234.50", None]
    assert [r.s for r in out] == ["12.34 %", None, "100.00 %", "50.00 %"]
    assert [r.c for r in out] == ["1,234", "5", "0", None]


def test_monthly_sales_for_given_months(spark):
    times = [dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)]
    ev = events(spark, [event(t, "purchase", price="5.00") for t in times])
    out = sales.monthly_product_sales(ev, months=["2024-02", "2024-03"]).collect()
    assert [(r.month, r.month_total, r.month_share) for r in out] == [
        ("2024-02", D("5.00"), 1.0),
        ("2024-03", D("0.00"), None),
    ]
    assert out[0].total_sales_product == D("10.00")


def test_repeat_purchase_ties_can_exceed_n_rows(spark):
    rows = []
    for product in (1, 2, 3):
        for s in range(2):
            rows.append(event(product * 100 + s, "purchase", product, user=9, session=f"p{product}-{s}"))
    out = sales.repeat_purchases(events(spark, rows), n=1).collect()
    assert [(r.rank, r.product_id) for r in out] == [(1, 1), (1, 2), (1, 3)]
