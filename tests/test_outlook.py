"""Suggestions and forecasts: what they promise, on made-up events and on a month that they did not see."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cartlens.operators import forecast, suggestions
from cartlens.plans import jobs
from tests.conftest import event, events


def test_suggestions_follow_a_users_own_interests(spark):
    rng = random.Random(4)
    pairs = [(u, min(int(rng.expovariate(0.08)), 49) + 1000 * (u % 2)) for u in range(300) for _ in range(5)]
    rows = suggestions.product_suggestions(spark.createDataFrame(pairs, "user_id long, product_id long")).collect()
    assert len({(r["user_id"], r["rank"]) for r in rows}) == len({(r["user_id"], r["product_id"]) for r in rows}) == len(rows) == 3000
    assert sum((r["user_id"] % 2 == 1) == (r["product_id"] >= 1000) for r in rows) >= 0.9 * len(rows)


def test_a_short_catalogue_is_suggested_whole(spark):
    rows = [event(t, product=p, user=u) for t, (p, u) in enumerate([(1, 1), (2, 1), (3, 2), (3, 2), (3, None), (None, 3)])]
    found = suggestions.product_suggestions(events(spark, rows)).collect()
    assert sorted((r["user_id"], r["rank"]) for r in found) == [(u, k) for u in (1, 2) for k in (1, 2, 3)]
    assert {r["product_id"] for r in found} == {1, 2, 3}
    assert suggestions.product_suggestions(events(spark, [])).count() == 0


def test_suggestions_keep_up_with_popularity_in_an_unseen_month(spark, sf001):
    ev = jobs.shop_events(spark, sf001).select("user_id", "product_id", "event_time")
    past = suggestions.before_latest_month(ev)
    later = ev.where(F.col("event_time") >= dt.datetime(2024, 12, 1)).select("user_id", "product_id").distinct()
    later = later.join(past, "user_id", "left_semi").persist()
    popular = past.groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).orderBy(F.desc("n")).limit(10)

    def reached(offered, on):
        return later.join(offered, on, "left_semi").select("user_id").distinct().count()

    users = later.select("user_id").distinct().count()
    assert users > 500
    assert reached(jobs.product_suggestions(spark, sf001), ["user_id", "product_id"]) >= reached(popular, "product_id") - 0.05 * users


def test_forecast_knows_the_week_and_ignores_a_peak(spark):
    first = dt.datetime(2024, 1, 1, 10)
    rows = []
    for day in range(84):
        price = (20 if day % 7 == 5 else 10) * (50 if day == 20 else 1)
        rows += [event(first + dt.timedelta(day), "purchase", category=1, price=price), event(first + dt.timedelta(day), "view", category=2)]
    rows.append(event(first + dt.timedelta(80), "purchase", category=3, price=5))
    found = {(r["category_id"], r["date"]): r for r in forecast.sales_forecast(events(spark, rows, 3)).collect()}
    assert sorted(found) == [(1, (first + dt.timedelta(d)).date()) for d in range(56, 84)]
    for (_, date), r in found.items():
        assert r["forecast"] == pytest.approx(20 if date.weekday() == 5 else 10) and r["revenue"] == round(r["forecast"])
    assert forecast.sales_forecast(events(spark, [])).count() == 0
    assert forecast.sales_forecast(events(spark, [event(0, "purchase")])).count() == 0


def test_forecast_is_no_worse_than_the_mean(spark, sf001):
    rows = jobs.sales_forecast(spark, sf001)
    start = rows.agg(F.min("date")).first()[0]
    past = jobs.shop_events(spark, sf001).where(F.to_date("event_time") < start)
    days = past.agg(F.datediff(F.lit(start), F.min(F.to_date("event_time")))).first()[0]
    mean = past.where("event_type = 'purchase'").groupBy("category_id").agg((F.sum("price") / days).cast("double").alias("mean"))
    errors = rows.join(mean, "category_id").agg(F.sum(F.pow(F.col("forecast") - F.col("revenue"), 2)), F.sum(F.pow(F.col("mean") - F.col("revenue"), 2)))
    ours, plain = errors.first()
    assert ours <= 1.1 * plain
