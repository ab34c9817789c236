"""Analytical operators: DataFrame in, DataFrame out, lazy until an action."""

from cartlens.operators.activity import (
    brand_share,
    busiest_days,
    category_funnel,
    hourly_activity,
    new_users_per_month,
    weekday_activity,
    weekday_intensity,
)
from cartlens.operators.approx import (
    approx_daily_active_users,
    approx_distinct_users_by_month,
    approx_price_quantiles_by_category,
    approx_profile_distribution,
    approx_session_duration_quantiles,
    approx_top_viewed_products,
)
from cartlens.operators.prepare import (
    attach_products,
    drop_duplicate_events,
    fill_missing_labels,
    monthly_extract,
    prepare_events,
    sample_events,
    session_sample,
    split_events,
)
from cartlens.operators.profiling import data_profile, profile_distribution, profile_missing, profile_overview
from cartlens.operators.quality import duplicate_event_audit, product_category_changes
from cartlens.operators.sales import (
    brand_monthly_revenue,
    carted_not_purchased,
    monthly_carted_not_purchased,
    repeat_buyer_share_by_category,
    category_purchases,
    daily_sales_totals,
    daily_sales_variability,
    monthly_product_sales,
    price_variation,
    product_conversion,
    repeat_purchases,
    top_categories,
    top_sales_days,
)
from cartlens.operators.sessions import (
    abandoned_cart_sessions,
    session_duration_histogram,
    session_durations,
    session_outcomes,
    session_user_conflicts,
    sessionize_by_gap,
)

__all__ = [
    "abandoned_cart_sessions",
    "approx_daily_active_users",
    "approx_distinct_users_by_month",
    "approx_price_quantiles_by_category",
    "approx_profile_distribution",
    "approx_session_duration_quantiles",
    "approx_top_viewed_products",
    "attach_products",
    "brand_monthly_revenue",
    "brand_share",
    "busiest_days",
    "carted_not_purchased",
    "monthly_carted_not_purchased",
    "repeat_buyer_share_by_category",
    "category_funnel",
    "category_purchases",
    "daily_sales_totals",
    "daily_sales_variability",
    "data_profile",
    "drop_duplicate_events",
    "duplicate_event_audit",
    "fill_missing_labels",
    "hourly_activity",
    "monthly_extract",
    "monthly_product_sales",
    "new_users_per_month",
    "prepare_events",
    "price_variation",
    "product_category_changes",
    "product_conversion",
    "profile_distribution",
    "profile_missing",
    "profile_overview",
    "repeat_purchases",
    "sample_events",
    "session_duration_histogram",
    "session_durations",
    "session_outcomes",
    "session_sample",
    "session_user_conflicts",
    "sessionize_by_gap",
    "split_events",
    "top_categories",
    "top_sales_days",
    "weekday_activity",
    "weekday_intensity",
]
