"""Reports about single shoppers: loyalty, value, carts to recover and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import month_key, safe_ratio
from cartlens.operators.sales import purchases
from cartlens.schema import CART, PURCHASE, REMOVE, VIEW


def weekly_retention(ev: DataFrame) -> DataFrame:
    """How many users first seen in a week have an event in each later week.

    Weeks start on Monday and are named by its date.  A user's weeks are a short set, so one
    aggregation gives both the first week and the later ones.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    seen = ev.where("user_id is not null and event_time is not null").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    pairs = seen.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = pairs.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its own week.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week", "weeks_later", cohort.alias("cohort_users"), "active_users", safe_ratio(F.col("active_users"), cohort).alias("retention")
    )


def customer_value_scores(ev: DataFrame, scores: int = 5) -> DataFrame:
    """Each buyer's latest purchase, purchase sessions and revenue, each scored from 1 to ``scores``.

    A score is 1 plus the whole part of ``scores`` times the share of buyers with a strictly
    lower value.  Only the lowest value of each score is needed to score everybody.
    """
    sessions = F.count_distinct("user_session") + F.max(F.col("user_session").isNull().cast("int"))
    buyers = purchases(ev).where("user_id is not null").groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"),
        sessions.cast("bigint").alias("purchase_sessions"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    measures = {
        "recency_score": F.unix_micros("last_purchase"),
        "frequency_score": F.col("purchase_sessions"),
        "monetary_score": (F.col("revenue") * 100).cast("bigint"),
    }
    steps = _score_steps(buyers, measures, scores).agg(F.collect_list(F.struct("measure", "least", "score"))).scalar()
    with_steps = buyers.withColumn("steps", steps)

    def score(name: str, value: Column) -> Column:
        reached = F.filter("steps", lambda s: (s["measure"] == name) & (s["least"] <= value))
        return F.array_max(F.transform(reached, lambda s: s["score"])).cast("int").alias(name)

    return with_steps.select(*buyers.columns, *[score(name, value) for name, value in measures.items()])


def _score_steps(buyers: DataFrame, measures: dict[str, Column], scores: int) -> DataFrame:
    """measure, score and the least value with that score.

    Distinct values are cut into about a hundred ranges by estimated quantiles, counted exactly
    in each range, and put behind the total of the ranges before, so no task orders all values.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in measures.items()]))
    values = buyers.select(pairs.alias("p")).groupBy("p.measure", "p.value").agg(F.count(F.lit(1)).alias("n"))
    cuts = values.groupBy("measure").agg(F.percentile_approx("value", [i / 100 for i in range(1, 100)], 1000).alias("cuts"))
    placed = values.join(cuts, "measure").withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    parts = placed.groupBy("measure", "part").agg(F.sum("n").alias("part_n"))
    before = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "measure", "part", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("before"),
        F.sum("part_n").over(Window.partitionBy("measure")).alias("buyers"),
    )
    inside = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, ["measure", "part"])
    score = F.expr(f"1 + ({scores} * (before + inside)) div buyers")
    return ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least"))


def cart_recovery_list(ev: DataFrame) -> DataFrame:
    """Users with products left in the cart, with those products and their value.

    A product is left when the user's latest row for it is an addition to the cart; a purchase
    or removal at the same time takes it off.  It counts at its price when last added.
    """
    t = F.col("event_type")
    added = F.max(F.when(t == CART, F.struct("event_time", "price")))
    per_product = ev.where(t.isin(CART, PURCHASE, REMOVE)).where("user_id is not null").groupBy("user_id", "product_id").agg(
        added.alias("added"), F.max(F.when(t != CART, F.col("event_time"))).alias("gone")
    )
    left = per_product.where("added is not null and (gone is null or gone < added.event_time)")
    return left.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.sum("added.price").cast("decimal(20,2)").alias("cart_value"),
        F.max("added.event_time").alias("last_cart_time"),
    )


def also_bought_products(ev: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products that most of its buyers also bought.

    ``similarity`` is the share of users who bought both among those who bought either.  Every
    pair is counted once, from its smaller id, and listed in both directions afterwards.
    """
    bought = purchases(ev).where("user_id is not null").select("user_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    both = bought.alias("x").join(bought.alias("y"), "user_id").where("x.product_id < y.product_id")
    both = both.groupBy(F.col("x.product_id").alias("a"), F.col("y.product_id").alias("b")).agg(F.count(F.lit(1)).alias("buyers_both"))
    both = both.join(buyers.selectExpr("product_id as a", "buyers as na"), "a").join(buyers.selectExpr("product_id as b", "buyers as nb"), "b")
    similarity = F.col("buyers_both") / (F.col("na") + F.col("nb") - F.col("buyers_both"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("also_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("also_product_id"))))
    listed = both.select(ways.alias("way"), "buyers_both", similarity.alias("similarity")).select("way.*", "buyers_both", "similarity")
    order = Window.partitionBy("product_id").orderBy(F.desc("buyers_both"), F.desc("similarity"), "also_product_id")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("product_id", "rank", "also_product_id", "buyers_both", "similarity")


def new_user_favourite_products(ev: DataFrame) -> DataFrame:
    """Per month, the number of new users and the product (or tied products) they dealt with most that month."""
    known = ev.where("user_id is not null and event_time is not null")
    counts = known.groupBy("user_id", month_key(F.col("event_time")).alias("month"), "product_id").agg(
        F.count_if(F.col("event_type").isin(VIEW, CART, PURCHASE)).alias("n")
    )
    first = counts.groupBy("user_id").agg(F.min("month").alias("month"))
    liked = counts.where("n > 0").join(first, ["user_id", "month"]).groupBy("month", "product_id").agg(F.sum("n").alias("interactions"))
    most = liked.groupBy("month").agg(F.max("interactions").alias("interactions"))
    months = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_users"))
    found = months.join(liked.join(most, ["month", "interactions"]), "month", "left")
    return found.select("month", "new_users", "product_id", F.coalesce("interactions", F.lit(0)).alias("interactions")).orderBy("month", "product_id")


def crawler_accounts(ev: DataFrame, times_usual: int = 20, per_thousand: int = 1) -> DataFrame:
    """Accounts that look at far more than shoppers do and hardly ever add or buy anything.

    Listed are users with at least ``times_usual`` times the mean number of events and at most
    ``per_thousand`` cart or purchase rows in a thousand, with what speaks for it: the sessions,
    the days seen and the events a session.
    """
    shopping = F.count_if(F.col("event_type").isin(CART, PURCHASE))
    users = ev.where("user_id is not null").groupBy("user_id", "user_session", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), shopping.alias("shopping_events")
    )
    users = users.groupBy("user_id").agg(
        F.sum("events").alias("events"), F.sum("shopping_events").alias("shopping_events"),
        F.count_distinct("user_session").alias("sessions"), F.count_distinct("day").alias("days"),
    )
    usual = users.agg(F.avg("events")).scalar()
    found = users.where((F.col("events") >= times_usual * usual) & (1000 * F.col("shopping_events") <= per_thousand * F.col("events")))
    return found.withColumn("events_per_session", safe_ratio(F.col("events"), F.col("sessions")))


def next_month_buyers(ev: DataFrame) -> DataFrame:
    """Every earlier user's likelihood to buy in the latest month, learned from the months before it.

    The measure is how often users with about as many events bought in the month that followed:
    events are counted on a logarithmic scale, one buyer and one non-buyer are added to each level, and
    a level takes over the rate of a lower one that is higher.  ``bought`` tells
    who did buy in the latest month, which no score depends on.
    """
    month = F.date_trunc("month", "event_time")
    months = ev.where("user_id is not null and event_time is not null").groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.max(F.col("event_type") == PURCHASE).alias("bought")
    )
    latest = months.agg(F.max("month")).scalar()
    so_far = Window.partitionBy("user_id").orderBy("month")
    # For each month with events: the events until then, and whether the user bought in the month after.
    follows = F.lead("month").over(so_far) == F.add_months("month", 1)
    known = months.select(
        "user_id", "month", F.sum("events").over(so_far).alias("until"),
        F.coalesce(follows & F.lead("bought").over(so_far), F.lit(False)).alias("next"),
    )
    level = F.floor(2 * F.log2("until")).cast("int")
    lessons = known.where(F.col("month") < F.add_months(latest, -1)).groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("next").alias("buyers")
    )
    # At most 126 levels, so this list stays small.
    rates = lessons.agg(F.collect_list(F.struct("level", ((F.col("buyers") + 1) / (F.col("n") + 2)).alias("rate")))).scalar()
    users = months.groupBy("user_id").agg(
        F.sum(F.when(F.col("month") < latest, F.col("events"))).alias("until"),
        F.coalesce(F.max(F.when(F.col("month") == latest, F.col("bought"))), F.lit(False)).alias("bought"),
    ).where("until is not null").withColumn("rates", rates)
    reached = F.transform(F.filter("rates", lambda r: r["level"] <= level), lambda r: r["rate"])
    # Within a level, and where rates are equal, more events still rank higher.
    activity = 1 - 1 / (1 + F.log2(F.col("until") + 1))
    score = 0.99 * F.coalesce(F.array_max(reached), F.lit(0.0)) + 0.01 * activity
    return users.select("user_id", score.alias("score"), "bought")


# --- DuckDB check queries ------------------------------------------------------
WEEKLY_RETENTION_SQL = f"""
WITH {UTC_EVENTS},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ev),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH {UTC_EVENTS},
b AS (SELECT user_id, max(event_time) AS last_purchase,
             count(DISTINCT user_session) + max(CASE WHEN user_session IS NULL THEN 1 ELSE 0 END) AS purchase_sessions,
             CAST(sum(price) AS DECIMAL(20,2)) AS revenue
      FROM ev WHERE event_type = 'purchase' GROUP BY 1)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY purchase_sessions) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS monetary_score
FROM b
"""

CART_RECOVERY_LIST_SQL = f"""
WITH {UTC_EVENTS},
l AS (SELECT *, max(event_time) OVER (PARTITION BY user_id, product_id) AS latest FROM ev
      WHERE event_type IN ('cart', 'purchase', 'remove_from_cart')),
p AS (SELECT user_id, product_id, max(price) AS price, max(event_time) AS added FROM l WHERE event_time = latest
      GROUP BY 1, 2 HAVING bool_and(event_type = 'cart'))
SELECT user_id, count(*) AS products, list(product_id ORDER BY product_id) AS product_ids,
       CAST(sum(price) AS DECIMAL(20,2)) AS cart_value, max(added) AS last_cart_time
FROM p GROUP BY 1
"""

ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH {UTC_EVENTS},
b AS (SELECT DISTINCT user_id, product_id FROM ev WHERE event_type = 'purchase'),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS also_product_id, count(*) AS buyers_both
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT p.*, buyers_both / (c.n + d.n - buyers_both) AS similarity
      FROM p JOIN c ON c.product_id = p.product_id JOIN c d ON d.product_id = p.also_product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY buyers_both DESC, similarity DESC, also_product_id) AS rank FROM s)
SELECT product_id, rank, also_product_id, buyers_both, similarity FROM r WHERE rank <= 10
"""

NEW_USER_FAVOURITE_PRODUCTS_SQL = f"""
WITH {UTC_EVENTS},
m AS (SELECT *, strftime(event_time, '%Y-%m') AS month,
             strftime(min(event_time) OVER (PARTITION BY user_id), '%Y-%m') AS first FROM ev),
u AS (SELECT month, count(DISTINCT user_id) AS new_users FROM m WHERE month = first GROUP BY 1),
i AS (SELECT month, product_id, count(*) AS interactions FROM m
      WHERE month = first AND event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2
      QUALIFY count(*) = max(count(*)) OVER (PARTITION BY month))
SELECT month, new_users, product_id, coalesce(interactions, 0) AS interactions
FROM u LEFT JOIN i USING (month) ORDER BY month, product_id
"""
