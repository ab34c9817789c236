"""Revenue to expect in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schema import PURCHASE


def sales_forecast(ev: DataFrame, days: int = 28) -> DataFrame:
    """Expected and actual revenue of each category for the last ``days`` dates, learned from the dates before.

    The forecast is a category's mean daily revenue, scaled by how the shop's median revenue on that weekday
    compares with its mean day: sale peaks raise a mean but are no part of a usual week.  Dates without
    purchases count as 0.  Categories without a purchase before the forecast dates are left out, and so
    is everything if there are no earlier dates.
    """
    bought = F.col("event_type") == PURCHASE
    daily = ev.where("event_time is not null").groupBy("category_id", F.to_date("event_time").alias("date"))
    daily = daily.agg(F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("price"))).alias("sales")).na.fill(0).checkpoint()
    today = F.current_date()  # for an empty log, whose result is empty whatever the dates
    first, last = daily.agg(F.coalesce(F.min("date"), today), F.coalesce(F.max("date"), today)).first()
    start = last - dt.timedelta(days - 1)
    known = max((start - first).days, 1)
    past = daily.where(F.col("date") < start)

    def dates(since: dt.date, until: dt.date):
        return F.explode(F.sequence(F.lit(since), F.lit(until))).alias("date")

    # One row a date, then one a weekday.
    calendar = daily.sparkSession.range(1).select(dates(min(first, start), start)).where(F.col("date") < start)
    shop = calendar.join(past.groupBy("date").agg(F.sum("sales").cast("double").alias("sales")), "date", "left").na.fill(0)
    weekdays = shop.groupBy(F.weekday("date").alias("weekday")).agg(F.median("sales").alias("usual"))
    weekdays = weekdays.join(F.broadcast(shop.agg(F.avg("sales").alias("mean")))).select("weekday", F.try_divide("usual", "mean").alias("scale"))
    level = past.groupBy("category_id").agg((F.sum("sales").cast("double") / known).alias("level"), F.sum("purchases").alias("n")).where("n > 0")
    rows = level.select("category_id", "level", dates(start, start + dt.timedelta(days - 1))).withColumn("weekday", F.weekday("date"))
    rows = rows.join(F.broadcast(weekdays), "weekday", "left")
    actual = daily.where(F.col("date") >= start).select(F.col("category_id").alias("category"), F.col("date").alias("day"), "sales")
    rows = rows.join(actual, F.col("category_id").eqNullSafe(F.col("category")) & (F.col("date") == F.col("day")), "left")
    return rows.select(
        "category_id", "date", F.greatest(F.col("level") * F.coalesce("scale", F.lit(1.0)), F.lit(0.0)).alias("forecast"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
