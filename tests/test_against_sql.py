"""Every exact job equals its DuckDB check query on the sf0.01 and odd tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from cartlens.operators import (
    activity,
    breakdowns,
    catalogue,
    history,
    journeys,
    prepare,
    profiling,
    quality,
    sales,
    sessions,
    shoppers,
)
from cartlens.plans import erasure, jobs, reports

CASES = {
    "top_categories": (jobs.top_categories, sales.TOP_CATEGORIES_SQL),
    "hourly_activity": (jobs.hourly_activity, activity.HOURLY_ACTIVITY_SQL),
    "repeat_purchases": (jobs.repeat_purchases, sales.REPEAT_PURCHASES_SQL),
    "monthly_product_sales": (jobs.monthly_product_sales, sales.MONTHLY_PRODUCT_SALES_SQL),
    "daily_sales_variability": (jobs.daily_sales_variability, sales.DAILY_SALES_VARIABILITY_SQL),
    "top_sales_days": (jobs.top_sales_days, sales.TOP_SALES_DAYS_SQL),
    "weekday_activity": (jobs.weekday_activity, activity.WEEKDAY_ACTIVITY_SQL),
    "price_variation": (jobs.price_variation, sales.PRICE_VARIATION_SQL),
    "format_report": (jobs.format_top_categories, reports.FORMATTED_TOP_CATEGORIES_SQL),
    "product_conversion": (jobs.product_conversion, sales.PRODUCT_CONVERSION_SQL),
    "busiest_days": (jobs.busiest_days, activity.BUSIEST_DAYS_SQL),
    "category_purchases": (jobs.category_purchases, sales.CATEGORY_PURCHASES_SQL),
    "brand_share": (jobs.brand_share, activity.BRAND_SHARE_SQL),
    "weekday_intensity": (jobs.weekday_intensity, activity.WEEKDAY_INTENSITY_SQL),
    "carted_not_purchased": (jobs.carted_not_purchased, sales.CARTED_NOT_PURCHASED_SQL),
    "new_users_per_month": (jobs.new_users_per_month, activity.NEW_USERS_PER_MONTH_SQL),
    "daily_sales_totals": (jobs.daily_sales_totals, sales.DAILY_SALES_TOTALS_SQL),
    "session_durations": (jobs.session_durations, sessions.SESSION_DURATIONS_SQL),
    "session_outcomes": (jobs.session_outcomes, sessions.SESSION_OUTCOMES_SQL),
    "session_duration_histogram": (jobs.session_duration_histogram, sessions.SESSION_DURATION_HISTOGRAM_SQL),
    "session_user_conflicts": (jobs.session_user_conflicts, sessions.SESSION_USER_CONFLICTS_SQL),
    "sessionize_by_gap": (jobs.sessionize_by_gap, sessions.SESSIONIZE_BY_GAP_SQL),
    "duplicate_event_audit": (jobs.duplicate_event_audit, quality.DUPLICATE_EVENT_AUDIT_SQL),
    "product_category_changes": (jobs.product_category_changes, quality.PRODUCT_CATEGORY_CHANGES_SQL),
    "profile_overview": (jobs.profile_overview, profiling.PROFILE_OVERVIEW_SQL),
    "profile_missing": (jobs.profile_missing, profiling.PROFILE_MISSING_SQL),
    "profile_distribution": (jobs.profile_distribution, profiling.PROFILE_DISTRIBUTION_SQL),
    "drop_duplicate_events": (jobs.drop_duplicate_events, prepare.DROP_DUPLICATE_EVENTS_SQL),
    "fill_missing_labels": (jobs.fill_missing_labels, prepare.FILL_MISSING_LABELS_SQL),
    "monthly_extract": (jobs.monthly_extract, prepare.MONTHLY_EXTRACT_SQL),
    "split_events": (jobs.split_events, prepare.SPLIT_PRODUCTS_SQL),
    "attach_products": (jobs.attach_products, prepare.ATTACH_PRODUCTS_SQL),
    "read_events": (jobs.read_events, prepare.EVENTS_SQL),
    "data_profile_report": (jobs.data_profile_report, profiling.DATA_PROFILE_SQL),
    "category_funnel": (jobs.category_funnel, activity.CATEGORY_FUNNEL_SQL),
    "brand_monthly_revenue": (jobs.brand_monthly_revenue, sales.BRAND_MONTHLY_REVENUE_SQL),
    "abandoned_cart_sessions": (jobs.abandoned_cart_sessions, sessions.ABANDONED_CART_SESSIONS_SQL),
    "monthly_carted_not_purchased": (jobs.monthly_carted_not_purchased, sales.MONTHLY_CARTED_NOT_PURCHASED_SQL),
    "repeat_buyer_share_by_category": (jobs.repeat_buyer_share_by_category, sales.REPEAT_BUYER_SHARE_BY_CATEGORY_SQL),
    "weekly_retention": (jobs.weekly_retention, shoppers.WEEKLY_RETENTION_SQL),
    "customer_value_scores": (jobs.customer_value_scores, shoppers.CUSTOMER_VALUE_SCORES_SQL),
    "cart_recovery_list": (jobs.cart_recovery_list, shoppers.CART_RECOVERY_LIST_SQL),
    "also_bought_products": (jobs.also_bought_products, shoppers.ALSO_BOUGHT_PRODUCTS_SQL),
    "new_user_favourite_products": (jobs.new_user_favourite_products, shoppers.NEW_USER_FAVOURITE_PRODUCTS_SQL),
    "category_tree_sales": (jobs.category_tree_sales, catalogue.CATEGORY_TREE_SALES_SQL),
    "price_change_impact": (jobs.price_change_impact, catalogue.PRICE_CHANGE_IMPACT_SQL),
    "catalog_reconciliation": (jobs.catalog_reconciliation, catalogue.CATALOG_RECONCILIATION_SQL),
    "monthly_sales_side_by_side": (jobs.monthly_sales_side_by_side, catalogue.MONTHLY_SALES_SIDE_BY_SIDE_SQL),
    "events_with_category_of_the_time": (jobs.events_with_category_of_the_time, history.EVENTS_WITH_CATEGORY_OF_THE_TIME_SQL),
    "erase_user_data": (jobs.erase_user_data, erasure.ERASED_USERS_SQL),
    "revenue_change_drivers": (jobs.revenue_change_drivers, breakdowns.REVENUE_CHANGE_DRIVERS_SQL),
    "undersold_products": (jobs.undersold_products, breakdowns.UNDERSOLD_PRODUCTS_SQL),
    "purchase_touchpoints": (jobs.purchase_touchpoints, journeys.PURCHASE_TOUCHPOINTS_SQL),
    "time_to_next_purchase": (jobs.time_to_next_purchase, journeys.TIME_TO_NEXT_PURCHASE_SQL),
    "sales_cube": (jobs.sales_cube, breakdowns.SALES_CUBE_SQL),
    "unusual_sales_days": (jobs.unusual_sales_days, breakdowns.UNUSUAL_SALES_DAYS_SQL),
}

TABLES = ("shop_events", "event_facts", "product_catalog")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck_for():
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.read_parquet(f"{folder}/{t}.parquet").create_view(t)
            cons[folder] = con
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, duck_for, folder, name):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    got = [tuple(_norm(v) for v in r) for r in job(spark, root).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_for(root).execute(sql).fetchall()]
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)
