"""Revenue by label and month and what changes it, unusual days, and products that sell less than they should."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import month_key
from cartlens.operators.sales import purchases
from cartlens.schema import PURCHASE, VIEW


def sales_cube(ev: DataFrame) -> DataFrame:
    """Purchases, revenue and buyers by month, department and brand, with all subtotals.

    The department is the first step of the category path.  Missing labels have names of their own, so
    a null always stands for a total.  Rows are added up for each buyer first: what is spread over the
    eight groupings no longer grows with repeated purchases.
    """
    path = F.coalesce("category_code", F.lit("not specified"))
    labels = [
        month_key(F.col("event_time")).alias("month"), F.substring_index(path, ".", 1).alias("department"),
        F.coalesce("brand", F.lit("unknown")).alias("brand"),
    ]
    buyers = purchases(ev).where("event_time is not null").groupBy(*labels, "user_id")
    buyers = buyers.agg(F.count("*").alias("n"), F.sum("price").alias("revenue"))
    return buyers.cube("month", "department", "brand").agg(
        F.sum("n").alias("purchases"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.count_distinct("user_id").alias("buyers")
    )


def unusual_sales_days(ev: DataFrame, spreads: float = 5) -> DataFrame:
    """Days whose revenue is more than ``spreads`` median deviations from the median of their weekday.

    Medians are hardly moved by the days that they are to reveal.  Sums are taken in cents, which
    keeps comparisons exact; after the first aggregation there is one row a day.
    """
    days = purchases(ev).where("event_time is not null").groupBy(F.to_date("event_time").alias("date")).agg(F.sum("price").alias("sales"))
    days = days.select("date", F.col("sales").cast("decimal(20,2)").alias("sales"), (F.col("sales") * 100).cast("bigint").alias("cents"))
    weekday = Window.partitionBy(F.weekday("date"))
    days = days.withColumn("usual", F.median("cents").over(weekday))
    days = days.withColumn("distance", F.abs(F.col("cents") - F.col("usual")))
    days = days.withColumn("spread", F.median("distance").over(weekday))
    return days.where(F.col("distance") > spreads * F.col("spread")).select(
        "date", "sales", (F.col("usual") / 100).alias("usual_sales"), (F.col("spread") / 100).alias("spread"),
        ((F.col("cents") - F.col("usual")) / 100).alias("deviation"),
    )


def revenue_change_drivers(ev: DataFrame) -> DataFrame:
    """Each category's revenue in a month and the month before, and what new and lost products and old prices make of it.

    ``revenue_at_old_prices`` is what the products sold in both months would have brought at their mean
    price of the earlier one.  Months run from the second to the last with purchases; a category has a row
    if it sold anything in the month or the calendar month before.
    """
    month = F.to_date(F.date_trunc("month", "event_time")).alias("month")
    totals = purchases(ev).where("event_time is not null").groupBy("category_id", "product_id", month)
    totals = totals.agg(F.count("*").alias("n"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
    # Each total counts for its own month and as the month before of the next one.
    both = F.array(F.struct("month", F.lit(True).alias("now")), F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")))
    sides = totals.select("category_id", "product_id", "n", "revenue", F.inline(both))

    def side(name: str, now: bool):
        return F.sum(F.when(F.col("now") == now, F.col(name)))

    products = sides.groupBy("category_id", "product_id", "month").agg(
        side("n", True).alias("n"), side("revenue", True).alias("revenue"), side("n", False).alias("n_before"), side("revenue", False).alias("before")
    )

    def total(value, kind: str, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    money = "decimal(20,2)"
    at_old_prices = F.col("before").cast("double") * F.col("n") / F.col("n_before")
    rows = products.groupBy("category_id", "month").agg(
        total(F.col("revenue"), money, "revenue"), total(F.col("before"), money, "revenue_before"),
        total(F.when(F.col("n_before").isNull(), F.col("revenue")), money, "new_revenue"),
        total(F.when(F.col("n").isNull(), F.col("before")), money, "lost_revenue"),
        total(at_old_prices, "double", "revenue_at_old_prices"),
    )
    # The first month has nothing before it, and the one after the last has no purchases; there is one row a category and month.
    whole = Window.partitionBy()
    rows = rows.withColumns({"first": F.min("month").over(whole), "end": F.max("month").over(whole)})
    rows = rows.where("month > first and month < end").drop("first", "end")
    return rows.withColumn("month", month_key(F.col("month")))


def undersold_products(ev: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products that fall furthest short of the purchases that their views would bring at their category's rate.

    A product is judged in each of its categories.  Shortfalls are compared as whole numbers, so a
    product that sells exactly as expected is never listed.
    """
    kinds = ev.where(F.col("event_type").isin(VIEW, PURCHASE)).groupBy("category_id", "product_id")
    counts = kinds.agg(F.count_if(F.col("event_type") == VIEW).alias("views"), F.count_if(F.col("event_type") == PURCHASE).alias("purchases"))
    category = Window.partitionBy("category_id")
    counts = counts.withColumns({"all_views": F.sum("views").over(category), "all_purchases": F.sum("purchases").over(category)})

    def times(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    short = times("views", "all_purchases") - times("purchases", "all_views")
    counts = counts.withColumn("short", short).where("short > 0")
    counts = counts.orderBy(F.desc(F.try_divide(F.col("short").cast("double"), F.col("all_views"))), "product_id", "category_id").limit(n)
    expected = F.try_divide(times("views", "all_purchases").cast("double"), F.col("all_views"))
    return counts.select("product_id", "category_id", "views", "purchases", expected.alias("expected_purchases"))


# --- DuckDB check queries ------------------------------------------------------

SALES_CUBE_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT strftime(event_time, '%Y-%m') AS month, split_part(coalesce(category_code, 'not specified'), '.', 1) AS department,
             coalesce(brand, 'unknown') AS brand, price, user_id
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL)
SELECT month, department, brand, count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM p GROUP BY CUBE (month, department, brand)
HAVING count(*) > 0
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH {UTC_EVENTS},
d AS (SELECT CAST(event_time AS DATE) AS date, sum(price) AS sales FROM ev WHERE event_type = 'purchase' GROUP BY 1),
u AS (SELECT *, median(100 * sales) OVER (PARTITION BY dayofweek(date)) AS usual FROM d),
s AS (SELECT *, median(abs(100 * sales - usual)) OVER (PARTITION BY dayofweek(date)) AS spread FROM u)
SELECT date, CAST(sales AS DECIMAL(20,2)) AS sales, usual / 100 AS usual_sales, spread / 100 AS spread, (100 * sales - usual) / 100 AS deviation
FROM s WHERE abs(100 * sales - usual) > 5 * spread
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {UTC_EVENTS},
t AS (SELECT category_id, product_id, date_trunc('month', event_time) AS month, count(*) AS n, sum(price) AS revenue
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT coalesce(t.category_id, b.category_id) AS category_id, coalesce(t.month, b.month + INTERVAL 1 MONTH) AS month,
             t.n, t.revenue, b.n AS n_before, b.revenue AS before
      FROM t FULL JOIN t b ON t.category_id = b.category_id AND t.product_id = b.product_id AND t.month = b.month + INTERVAL 1 MONTH)
SELECT category_id, strftime(month, '%Y-%m') AS month, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(before), 0) AS DECIMAL(20,2)) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (n_before IS NULL), 0) AS DECIMAL(20,2)) AS new_revenue,
       CAST(coalesce(sum(before) FILTER (n IS NULL), 0) AS DECIMAL(20,2)) AS lost_revenue,
       coalesce(sum(CAST(before AS DOUBLE) / n_before * n), 0) AS revenue_at_old_prices
FROM j WHERE month > (SELECT min(month) FROM t) AND month <= (SELECT max(month) FROM t) GROUP BY 1, 2
"""

UNDERSOLD_PRODUCTS_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT product_id, category_id, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'purchase') AS purchases
      FROM ev GROUP BY 1, 2),
t AS (SELECT *, sum(views) OVER (PARTITION BY category_id) AS v, sum(purchases) OVER (PARTITION BY category_id) AS p FROM c)
SELECT product_id, category_id, views, purchases, views * p / v AS expected_purchases
FROM t WHERE views * p > purchases * v ORDER BY (views * p - purchases * v) / v DESC, product_id, category_id LIMIT 20
"""
