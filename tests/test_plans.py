"""Physical plans keep filters in the scan, read only needed columns and stay in the JVM."""

import pytest

from cartlens.operators import activity, approx, prepare, profiling, quality, sales, sessions
from cartlens.plans import jobs
from cartlens.streaming import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def ev(spark, sf001):
    return jobs.shop_events(spark, sf001)


ALL = {
    "top_categories": sales.top_categories,
    "repeat_purchases": sales.repeat_purchases,
    "monthly_product_sales": sales.monthly_product_sales,
    "price_variation": sales.price_variation,
    "top_sales_days": sales.top_sales_days,
    "hourly_activity": activity.hourly_activity,
    "weekday_activity": activity.weekday_activity,
    "brand_share": activity.brand_share,
    "session_outcomes": sessions.session_outcomes,
    "sessionize_by_gap": sessions.sessionize_by_gap,
    "sample_events": lambda e: prepare.sample_events(e, 0.1, seed=1),
    "monthly_extract": prepare.monthly_extract,
    "approx_profile_distribution": approx.approx_profile_distribution,
}


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_python_evaluation(ev, name):
    text = plan_text(ALL[name](ev))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize("name", ["top_categories", "repeat_purchases", "price_variation", "monthly_product_sales"])
def test_purchase_filter_reaches_the_scan(ev, name):
    pushed = [line for line in formatted(ALL[name](ev)).splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(event_type,purchase)" in line for line in pushed)


def test_scans_read_only_the_needed_columns(ev):
    text = formatted(activity.hourly_activity(ev))
    assert "ReadSchema: struct<event_time:timestamp,event_type:string>" in text
    text = formatted(sessions.session_outcomes(ev))
    assert "ReadSchema: struct<event_time:timestamp,event_type:string,user_session:string>" in text


def test_a_month_is_cut_before_its_events_are_shuffled(spark, ev):
    setting = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(setting, None)
    text = plan_text(prepare.monthly_extract(ev, n=3000))
    # Top-down: the numbering, the shuffle that feeds it, and below that shuffle the join that drops later sessions.
    assert text.index("Window") < text.index("Exchange") < text.index("BroadcastHashJoin") and "LeftSemi" in text
    assert spark.conf.get(setting, None) == before


def test_report_windows_run_over_aggregates(ev):
    text = plan_text(sales.top_categories(ev))
    # The only windows sit above the aggregation: the scan feeds an aggregate first.
    assert text.rindex("HashAggregate") > text.rindex("Window")


REPEATS = {
    "drop_duplicate_events": prepare.drop_duplicate_events,
    "duplicate_event_audit": quality.duplicate_event_audit,
    "profile_overview": profiling.profile_overview,
    "sample_events": lambda e: prepare.sample_events(e, 0.1, seed=1),
}


@pytest.mark.parametrize("name", sorted(REPEATS))
def test_whole_rows_are_not_combined_before_they_are_shuffled(ev, name):
    text = plan_text(REPEATS[name](ev))
    below = text[text.rindex("REPARTITION_BY_COL") :]
    assert "Aggregate" not in below[: below.index("Scan")]


def test_new_events_are_shuffled_once(ev):
    assert plan_text(queries.unseen_events(ev, None)).count("Exchange") == 1
