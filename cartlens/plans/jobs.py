"""Jobs over a folder of event tables: ``job(spark, tables_root) -> DataFrame``.

``tables_root`` holds the Parquet tables ``shop_events``, ``event_facts``,
``product_catalog`` and ``event_csv_lines`` as ``<name>.parquet``.  Each job
pins the session to UTC, reads what it needs and returns a lazy result; jobs
that write datasets put them in a fresh folder under the cluster's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators import (
    activity,
    approx,
    breakdowns,
    catalogue,
    forecast,
    history,
    journeys,
    prepare,
    profiling,
    quality,
    sales,
    sessions,
    shoppers,
    suggestions,
)
from cartlens.plans import erasure, pipelines, refresh, reports
from cartlens.runtime import ensure_checkpoint_dir, new_work_dir, use_utc
from cartlens.schema import EVENT_SCHEMA
from cartlens.sources import csv_lines, files


def shop_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed event log of a table folder, in UTC."""
    use_utc(spark)
    return files.read_events(spark, f"{root.rstrip('/')}/shop_events.parquet")


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw event CSV lines of a table folder."""
    use_utc(spark)
    return files.read_table(spark, root, "event_csv_lines")


def split_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Facts and product catalog of the split layout."""
    use_utc(spark)
    return files.read_table(spark, root, "event_facts"), files.read_table(spark, root, "product_catalog")


# --- marketing reports -------------------------------------------------------


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_categories(shop_events(spark, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_activity(shop_events(spark, root))


def repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    return sales.repeat_purchases(shop_events(spark, root))


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_product_sales(shop_events(spark, root))


def daily_sales_variability(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_variability(shop_events(spark, root))


def top_sales_days(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_sales_days(shop_events(spark, root))


def weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_activity(shop_events(spark, root))


def price_variation(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_variation(shop_events(spark, root))


def format_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """``top_categories`` as display text."""
    spec = reports.INSIGHT_REPORTS[0]
    return spec.display(shop_events(spark, root))


# --- reports of the earlier report set and other questions -------------------


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_conversion(shop_events(spark, root))


def busiest_days(spark: SparkSession, root: str) -> DataFrame:
    return activity.busiest_days(shop_events(spark, root))


def category_purchases(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_purchases(shop_events(spark, root))


def brand_share(spark: SparkSession, root: str) -> DataFrame:
    return activity.brand_share(shop_events(spark, root))


def weekday_intensity(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_intensity(shop_events(spark, root))


def carted_not_purchased(spark: SparkSession, root: str) -> DataFrame:
    return sales.carted_not_purchased(shop_events(spark, root))


def new_users_per_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_users_per_month(shop_events(spark, root))


def daily_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_totals(shop_events(spark, root))


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    return activity.category_funnel(shop_events(spark, root))


def brand_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.brand_monthly_revenue(shop_events(spark, root))


def abandoned_cart_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.abandoned_cart_sessions(shop_events(spark, root))


# --- sessions ----------------------------------------------------------------


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_durations(shop_events(spark, root))


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_outcomes(shop_events(spark, root))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_duration_histogram(shop_events(spark, root))


def session_user_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_user_conflicts(shop_events(spark, root))


def sessionize_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize_by_gap(shop_events(spark, root))


# --- data quality and profile ------------------------------------------------


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_audit(shop_events(spark, root))


def product_category_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_category_changes(shop_events(spark, root))


def profile_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_overview(shop_events(spark, root))


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_missing(shop_events(spark, root))


def profile_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_distribution(shop_events(spark, root))


# --- estimates ---------------------------------------------------------------


def approx_profile_distribution(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_profile_distribution(shop_events(spark, root))


def approx_distinct_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_by_month(shop_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(shop_events(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(shop_events(spark, root))


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_viewed_products(shop_events(spark, root))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(shop_events(spark, root))


def monthly_carted_not_purchased(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_carted_not_purchased(shop_events(spark, root))


def repeat_buyer_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.repeat_buyer_share_by_category(shop_events(spark, root))


# --- preparation -------------------------------------------------------------


def drop_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return prepare.drop_duplicate_events(shop_events(spark, root))


def fill_missing_labels(spark: SparkSession, root: str) -> DataFrame:
    return prepare.fill_missing_labels(shop_events(spark, root))


def sample_events(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 20241129) -> DataFrame:
    return prepare.sample_events(shop_events(spark, root), fraction, seed)


def session_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 20241129) -> DataFrame:
    return prepare.session_sample(shop_events(spark, root), fraction, seed)


def monthly_extract(spark: SparkSession, root: str) -> DataFrame:
    return prepare.monthly_extract(shop_events(spark, root))


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """The product part of the split layout (the facts are the other half)."""
    _, products = prepare.split_events(shop_events(spark, root))
    return products


def attach_products(spark: SparkSession, root: str) -> DataFrame:
    facts, catalog = split_tables(spark, root)
    return prepare.attach_products(facts, catalog)


# --- scans and sinks ---------------------------------------------------------


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return shop_events(spark, root)


def read_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """Lenient typed scan of the raw event lines (files bind columns by header)."""
    return csv_lines.read_event_lines(event_lines(spark, root))


def ingest_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed events of the raw lines, written with their quarantine; read back."""
    dest = new_work_dir(spark, "ingest")
    events_path, _ = pipelines.ingest_event_files(event_lines(spark, root), dest)
    return spark.read.parquet(events_path)


def write_events(spark: SparkSession, root: str) -> DataFrame:
    path = files.write_events(shop_events(spark, root), new_work_dir(spark, "events"))
    return files.read_events(spark, path)


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the formatted top-categories report and read it back."""
    dest = new_work_dir(spark, "report")
    path = files.write_report(format_top_categories(spark, root), dest, "top_categories")
    return files.read_report(spark, path)


# --- multi-step runs ---------------------------------------------------------


def prepare_event_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    path, _ = pipelines.prepare_event_sample(event_lines(spark, root), new_work_dir(spark, "sample"), fraction)
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def insight_reports_run(spark: SparkSession, root: str) -> DataFrame:
    dest = new_work_dir(spark, "insights")
    return reports.run_insight_reports(spark, shop_events(spark, root), dest)


def raw_to_insight_reports(spark: SparkSession, root: str) -> DataFrame:
    dest = new_work_dir(spark, "raw-insights")
    return pipelines.raw_to_insight_reports(event_lines(spark, root), dest)


def earlier_reports_run(spark: SparkSession, root: str) -> DataFrame:
    dest = new_work_dir(spark, "earlier")
    return reports.run_earlier_reports(spark, shop_events(spark, root), dest)


def session_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_analysis_report(shop_events(spark, root), new_work_dir(spark, "sessions"))


def data_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.data_profile_report(shop_events(spark, root), new_work_dir(spark, "profile"))


def monthly_extract_export(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.monthly_extract_export(shop_events(spark, root), new_work_dir(spark, "extracts"))


def split_layout_export(spark: SparkSession, root: str) -> DataFrame:
    _, products = pipelines.split_layout_export(shop_events(spark, root), new_work_dir(spark, "split"))
    return products


def split_layout_reports(spark: SparkSession, root: str) -> DataFrame:
    facts, catalog = split_tables(spark, root)
    return pipelines.split_layout_reports(facts, catalog, new_work_dir(spark, "split-reports"))


def load_new_event_files(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.load_new_event_files(event_lines(spark, root), new_work_dir(spark, "landing"))


# --- shoppers and catalogue ------------------------------------------------------


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.weekly_retention(shop_events(spark, root))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.customer_value_scores(shop_events(spark, root))


def cart_recovery_list(spark: SparkSession, root: str) -> DataFrame:
    """The campaign's list, written as Parquet and read back."""
    path = f"{new_work_dir(spark, 'cart-recovery')}/users"
    shoppers.cart_recovery_list(shop_events(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def also_bought_products(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.also_bought_products(shop_events(spark, root))


def new_user_favourite_products(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.new_user_favourite_products(shop_events(spark, root))


def crawler_accounts(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.crawler_accounts(shop_events(spark, root))


def category_tree_sales(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.category_tree_sales(shop_events(spark, root))


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.price_change_impact(shop_events(spark, root))


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.catalog_reconciliation(*split_tables(spark, root))


def monthly_sales_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """The last quarter of 2024, month by month."""
    return catalogue.monthly_sales_side_by_side(shop_events(spark, root), ["2024-10", "2024-11", "2024-12"])


def next_month_buyers(spark: SparkSession, root: str) -> DataFrame:
    return shoppers.next_month_buyers(shop_events(spark, root))


def pseudonymised_export(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The event log for outside analysts, written as Parquet; without ``secret`` a new one is drawn and forgotten."""
    path = new_work_dir(spark, "pseudonymised")
    prepare.pseudonymise(shop_events(spark, root), secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)


def read_csv_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """Four columns of the raw event files, with texts as written."""
    schema = T.StructType.fromDDL("event_time string, product_id string, price string, user_id bigint")
    return csv_lines.read_lines_with_schema(event_lines(spark, root), schema)


# --- paths to purchase, baskets and breakdowns -----------------------------------


def refresh_reports_on_delivery(spark: SparkSession, root: str, deliveries: int = 2) -> DataFrame:
    """The raw event files in ``deliveries`` about equal deliveries, with the reports rewritten after each."""
    lines = event_lines(spark, root)
    each = -(-lines.select("file_name").distinct().count() // deliveries)
    folder = new_work_dir(spark, "deliveries")
    return refresh.refresh_reports_on_delivery(lines, f"{folder}/table", f"{folder}/reports", max(each, 1))


def events_with_category_of_the_time(spark: SparkSession, root: str) -> DataFrame:
    return history.events_with_category_of_the_time(*split_tables(spark, root), shop_events(spark, root))


def purchase_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return journeys.purchase_touchpoints(shop_events(spark, root))


def baskets_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return journeys.baskets_bought_together(shop_events(spark, root))


def common_paths_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return journeys.common_paths_to_purchase(shop_events(spark, root))


def time_to_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    return journeys.time_to_next_purchase(shop_events(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_cube(shop_events(spark, root))


def unusual_sales_days(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.unusual_sales_days(shop_events(spark, root))


def product_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return journeys.product_transition_rank(shop_events(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.revenue_change_drivers(shop_events(spark, root))


def undersold_products(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.undersold_products(shop_events(spark, root))


# --- what comes next ---------------------------------------------------------------


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Rows written as Parquet, in place of an earlier run's, and read back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def product_suggestions(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Suggestions from all months but the latest, which is left to judge them by; written to ``dest`` or a new folder."""
    ensure_checkpoint_dir(spark)
    found = suggestions.product_suggestions(suggestions.before_latest_month(shop_events(spark, root)))
    return _stored(found, dest or new_work_dir(spark, "suggestions"))


def sales_forecast(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The forecast for the last four weeks beside what they brought; written to ``dest`` or a new folder."""
    ensure_checkpoint_dir(spark)
    return _stored(forecast.sales_forecast(shop_events(spark, root)), dest or new_work_dir(spark, "forecast"))


# --- requests by users --------------------------------------------------------------


def erase_user_data(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """Store the events as a table, erase ``users`` from it and write the eight reports from what is left.

    Without a list of requests every user whose id is divisible by 100 is erased.
    """
    ev = shop_events(spark, root)
    users = ev.select("user_id").where(F.col("user_id") % 100 == 0) if users is None else users
    folder = new_work_dir(spark, "erasure")
    erasure.store_events(ev, f"{folder}/table")
    found = erasure.erase_users(spark, f"{folder}/table", users)
    reports.run_insight_reports(spark, erasure.stored_events(spark, f"{folder}/table").drop("month"), f"{folder}/reports", show=False)
    return found
