"""Purchase and revenue reports.

Purchases are rows whose ``event_type`` is exactly ``purchase``; every copy of a
repeated row counts, and revenue is the sum of ``price`` (there is no quantity).
Each report aggregates first and only then ranks, joins or windows the small
aggregate, so no task ever holds the raw rows of one product, day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import half_up_ratio, month_key, safe_ratio, utc_date
from cartlens.schema import CART, PURCHASE, VIEW

# A product key in the revenue reports: a product that moved to another category
# or brand is reported once per (category, brand).
PRODUCT_KEY = ("product_id", "category_id", "brand")


def purchases(ev: DataFrame) -> DataFrame:
    """The purchase rows of an event log (the filter reaches the Parquet scan)."""
    return ev.where(F.col("event_type") == F.lit(PURCHASE))


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


# The finest grain the purchase reports need; every one of them can be rolled
# up from purchase totals at this grain, so a report run aggregates the raw
# events once for all of them.
PURCHASE_GRAIN = ("category_id", "product_id", "category_code", "brand", "date", "price")


def purchase_totals(ev: DataFrame, keys: tuple[str, ...] = PURCHASE_GRAIN) -> DataFrame:
    """Purchase count ``n`` and revenue per ``keys``; ``date`` is the event's calendar day.

    Rows without a time keep a null ``date``: they count in the reports that
    ignore time and are left out of the daily and monthly ones.
    """
    cols = [utc_date(F.col("event_time")).alias("date") if k == "date" else F.col(k) for k in keys]
    return purchases(ev).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))


def _roll_up(totals: DataFrame, *keys) -> DataFrame:
    return totals.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))


def top_categories(ev: DataFrame, n: int = 10) -> DataFrame:
    """Categories by purchase count, each with its most purchased product(s).

    Per category: purchase count and revenue.  The best products are all those
    whose purchase count equals the category's highest; each gives one row per
    distinct ``category_code`` seen on its purchases in that category.  The share
    is product revenue over category revenue.  The first ``n`` rows are kept, so
    ties can leave fewer than ``n`` categories.
    """
    return top_categories_from(purchase_totals(ev, ("category_id", "product_id", "category_code")), n)


def top_categories_from(totals: DataFrame, n: int = 10) -> DataFrame:
    """``top_categories`` rolled up from ``purchase_totals`` at any grain including its keys."""
    grain = _roll_up(totals, "category_id", "product_id", "category_code")
    by_category = Window.partitionBy("category_id")
    by_product = Window.partitionBy("category_id", "product_id")
    ranked = (
        grain.withColumn("count_purchase_category", F.sum("n").over(by_category))
        .withColumn("sales_category", F.sum("revenue").over(by_category))
        .withColumn("count_purchase_product", F.sum("n").over(by_product))
        .withColumn("sales_product", F.sum("revenue").over(by_product))
        .withColumn("best_count", F.max("count_purchase_product").over(by_category))
        .where(F.col("count_purchase_product") == F.col("best_count"))
    )
    return (
        ranked.select(
            "category_id",
            "category_code",
            F.col("count_purchase_category").cast("bigint").alias("count_purchase_category"),
            F.col("sales_category").cast("decimal(20,2)").alias("sales_category"),
            F.col("product_id").alias("best_selling_product_id"),
            F.col("count_purchase_product").cast("bigint").alias("count_purchase_product"),
            F.col("sales_product").cast("decimal(20,2)").alias("sales_product"),
            safe_ratio(F.col("sales_product"), F.col("sales_category")).alias("category_sales_per"),
        )
        .orderBy(
            F.col("count_purchase_category").desc(),
            *_asc("category_id", "best_selling_product_id", "category_code"),
        )
        .limit(n)
    )


def repeat_purchases(ev: DataFrame, n: int = 10, bounds: tuple[int, int] = (15, 30)) -> DataFrame:
    """Per month, the products most users bought again in separate sessions.

    A user's recurrence for a (product, brand, month) is the number of distinct
    sessions (a null session is one value) in which they bought it.  Users with
    recurrence of 2 or more are counted in three bands split at ``bounds``; the
    products are dense-ranked by the band total within each month and ranks up
    to ``n`` are kept.
    """
    low, high = bounds
    keys = ["product_id", "brand", "month", "user_id"]
    sessions = (
        purchases(ev)
        .where(F.col("event_time").isNotNull())
        .select("product_id", "brand", month_key(F.col("event_time")).alias("month"), "user_id", "user_session")
        .distinct()
    )
    recurrence = sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("recurrence"))
    r = F.col("recurrence")
    bands = (
        recurrence.where(r >= 2)
        .groupBy("product_id", "brand", "month")
        .agg(
            F.count_if(r <= low).alias("users_2_15"),
            F.count_if((r > low) & (r <= high)).alias("users_16_30"),
            F.count_if(r > high).alias("users_over_30"),
        )
        .withColumn("total_recurrence", F.col("users_2_15") + F.col("users_16_30") + F.col("users_over_30"))
    )
    w = Window.partitionBy("month").orderBy(F.col("total_recurrence").desc())
    return (
        bands.withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= n)
        .select(
            "month",
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            "brand",
            "users_2_15",
            "users_16_30",
            "users_over_30",
            "total_recurrence",
        )
        .orderBy(*_asc("month", "rank", "product_id", "brand"))
    )


def month_revenue(totals: DataFrame) -> DataFrame:
    """Revenue per product key and ``yyyy-MM`` month, from dated purchase totals."""
    return (
        totals.where(F.col("date").isNotNull())
        .groupBy(*PRODUCT_KEY, month_key(F.col("date")).alias("month"))
        .agg(F.sum("revenue").alias("month_total"))
    )


def monthly_product_sales(ev: DataFrame, n: int = 20, months: list[str] | None = None) -> DataFrame:
    """Monthly revenue of the top ``n`` product keys and their share of each month.

    One row per kept key and per month holding any purchase (or per month of
    ``months``, given as ``yyyy-MM``); a month in which the key sold nothing
    shows 0.00.  The share divides by the month's revenue over all products,
    before the cut.  Keys are ranked by their revenue over the whole input.
    """
    return monthly_product_sales_from(purchase_totals(ev, (*PRODUCT_KEY, "date")), n, months)


def monthly_product_sales_from(totals: DataFrame, n: int = 20, months: list[str] | None = None) -> DataFrame:
    """``monthly_product_sales`` rolled up from purchase totals that include the key and date."""
    per_month = month_revenue(totals)
    months_seen = per_month.groupBy("month").agg(F.sum("month_total").alias("all_products"))
    if months is None:
        months = months_seen
    else:
        wanted = totals.sparkSession.createDataFrame([(m,) for m in months], "month string")
        months = wanted.join(months_seen, "month", "left").select(
            "month", F.coalesce(F.col("all_products"), F.lit(0).cast("decimal(30,2)")).alias("all_products")
        )
    # The month list is bounded by the calendar span of the data, so it is
    # computed once as a scalar subquery instead of being joined to every row.
    month_list = months.agg(F.sort_array(F.collect_list(F.struct("month", "all_products")))).scalar()
    top = (
        per_month.groupBy(*PRODUCT_KEY)
        .agg(F.sum("month_total").alias("total_sales_product"))
        .orderBy(F.col("total_sales_product").desc(), *_asc(*PRODUCT_KEY))
        .limit(n)
    )
    grid = (
        top.select(*PRODUCT_KEY, "total_sales_product", F.explode(month_list).alias("m"))
        .select(
            *PRODUCT_KEY,
            "total_sales_product",
            F.col("m.month").alias("month"),
            F.col("m.all_products").alias("all_products"),
        )
        .alias("g")
    )
    # The kept keys are at most n rows: broadcasting them limits the month revenue
    # table to those keys without shuffling it.
    keys = top.select(*[F.col(c).alias(f"top_{c}") for c in PRODUCT_KEY])
    on_key = [per_month[c].eqNullSafe(keys[f"top_{c}"]) for c in PRODUCT_KEY]
    kept = per_month.join(F.broadcast(keys), on_key, "left_semi").alias("k")
    cond = [F.col(f"g.{c}").eqNullSafe(F.col(f"k.{c}")) for c in PRODUCT_KEY] + [
        F.col("g.month") == F.col("k.month")
    ]
    joined = grid.join(kept, cond, "left")
    total = F.coalesce(F.col("k.month_total"), F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        *[F.col(f"g.{c}").alias(c) for c in PRODUCT_KEY],
        F.col("g.month").alias("month"),
        total.cast("decimal(20,2)").alias("month_total"),
        safe_ratio(total, F.col("g.all_products")).alias("month_share"),
        F.col("g.total_sales_product").cast("decimal(20,2)").alias("total_sales_product"),
    ).orderBy(F.col("total_sales_product").desc(), *_asc(*PRODUCT_KEY, "month"))


def daily_sales_totals(ev: DataFrame) -> DataFrame:
    """Purchase revenue and purchase count per calendar day holding a purchase."""
    return daily_sales_totals_from(purchase_totals(ev, ("date",)))


def daily_sales_totals_from(totals: DataFrame) -> DataFrame:
    """``daily_sales_totals`` rolled up from dated purchase totals."""
    return (
        _roll_up(totals.where(F.col("date").isNotNull()), "date")
        .select("date", F.col("revenue").cast("decimal(20,2)").alias("sales"), F.col("n").cast("bigint").alias("purchases"))
        .orderBy("date")
    )


def _daily_sales(totals: DataFrame) -> DataFrame:
    return (
        _roll_up(totals.where(F.col("date").isNotNull()), "date")
        .select("date", F.col("revenue").cast("decimal(20,2)").alias("sales"))
    )


def daily_sales_variability(ev: DataFrame) -> DataFrame:
    """One row describing how daily purchase revenue varies across days.

    Days without purchases are absent, not zero.  ``stddev`` is the sample
    standard deviation; the coefficient of variation is stddev over mean.
    """
    return daily_sales_variability_from(purchase_totals(ev, ("date",)))


def daily_sales_variability_from(totals: DataFrame) -> DataFrame:
    """``daily_sales_variability`` rolled up from dated purchase totals."""
    daily = _daily_sales(totals)
    stats = daily.agg(
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.avg(F.col("sales").cast("double")).alias("avg_sales"),
        F.stddev_samp(F.col("sales").cast("double")).alias("stddev"),
    )
    return stats.select(
        F.col("min_sales").cast("decimal(20,2)").alias("min_sales"),
        F.col("max_sales").cast("decimal(20,2)").alias("max_sales"),
        (F.col("max_sales") - F.col("min_sales")).cast("decimal(20,2)").alias("range_sales"),
        "avg_sales",
        "stddev",
        F.try_divide(F.col("stddev"), F.col("avg_sales")).alias("coefficient_var"),
    )


def top_sales_days(ev: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` days with the highest purchase revenue and their distance from the mean day."""
    return top_sales_days_from(purchase_totals(ev, ("date",)), n)


def top_sales_days_from(totals: DataFrame, n: int = 20) -> DataFrame:
    """``top_sales_days`` rolled up from dated purchase totals."""
    daily = _daily_sales(totals)
    mean = daily.agg(F.avg(F.col("sales").cast("double"))).scalar()
    sales = F.col("sales").cast("double")
    return (
        daily.orderBy(F.col("sales").desc(), F.col("date").asc())
        .limit(n)
        .select(
            "date",
            "sales",
            (sales - mean).alias("deviation"),
            F.try_divide(sales - mean, mean).alias("deviation_per"),
        )
        .orderBy(F.col("sales").desc(), F.col("date").asc())
    )


def price_variation(ev: DataFrame, n: int = 20) -> DataFrame:
    """Spread of the distinct prices paid for the top ``n`` product keys by revenue.

    ``total_sales`` sums every purchase; the mean, range and sample standard
    deviation weigh each distinct price once.
    """
    return price_variation_from(purchase_totals(ev, (*PRODUCT_KEY, "price")), n)


def price_variation_from(totals: DataFrame, n: int = 20) -> DataFrame:
    """``price_variation`` rolled up from purchase totals that include the key and price."""
    by_price = totals.groupBy(*PRODUCT_KEY, "price").agg(F.sum("revenue").alias("paid"))
    p = F.col("price").cast("double")
    stats = by_price.groupBy(*PRODUCT_KEY).agg(
        F.sum("paid").cast("decimal(20,2)").alias("total_sales"),
        F.avg(p).alias("avg_price"),
        (F.max("price") - F.min("price")).cast("decimal(20,2)").alias("range_price"),
        F.stddev_samp(p).alias("stddev_price"),
    )
    return (
        stats.withColumn("coefficient_var", F.try_divide(F.col("stddev_price"), F.col("avg_price")))
        .orderBy(F.col("total_sales").desc(), *_asc(*PRODUCT_KEY))
        .limit(n)
        .select(*PRODUCT_KEY, "total_sales", "avg_price", "range_price", "stddev_price", "coefficient_var")
    )


def product_conversion(ev: DataFrame, n: int = 10) -> DataFrame:
    """The most purchased (product, brand) pairs with counts per type and purchases per view."""
    t = F.col("event_type")
    counts = ev.groupBy("product_id", "brand").agg(
        F.count_if(t == CART).alias("cart"),
        F.count_if(t == PURCHASE).alias("purchase"),
        F.count_if(t == VIEW).alias("view"),
    )
    return (
        counts.orderBy(F.col("purchase").desc(), *_asc("product_id", "brand"))
        .limit(n)
        .select(
            "product_id",
            "brand",
            "cart",
            "purchase",
            "view",
            half_up_ratio(F.col("purchase"), F.col("view"), 3).alias("sales_views_relation"),
        )
    )


def category_purchases(ev: DataFrame, n: int | None = 5) -> DataFrame:
    """Purchase counts per (category_id, category_code); the top ``n`` when ``n`` is given."""
    return category_purchases_from(purchase_totals(ev, ("category_id", "category_code")), n)


def category_purchases_from(totals: DataFrame, n: int | None = 5) -> DataFrame:
    """``category_purchases`` rolled up from purchase totals that include the category."""
    counts = totals.groupBy("category_id", "category_code").agg(F.sum("n").cast("bigint").alias("sales"))
    ordered = counts.orderBy(F.col("sales").desc(), *_asc("category_id", "category_code"))
    return ordered if n is None else ordered.limit(n)


def carted_not_purchased(ev: DataFrame) -> DataFrame:
    """Products added to a cart that nobody ever bought, with cart events and users."""
    t = F.col("event_type")
    per_user = (
        ev.where(t.isin(CART, PURCHASE))
        .groupBy("product_id", "user_id")
        .agg(F.count_if(t == CART).alias("carts"), F.count_if(t == PURCHASE).alias("buys"))
    )
    per_product = per_user.groupBy("product_id").agg(
        F.sum("carts").alias("cart_events"),
        F.count_if((F.col("carts") > 0) & F.col("user_id").isNotNull()).alias("cart_users"),
        F.sum("buys").alias("buys"),
    )
    return (
        per_product.where((F.col("cart_events") > 0) & (F.col("buys") == 0))
        .select("product_id", F.col("cart_events").cast("bigint"), F.col("cart_users").cast("bigint"))
        .orderBy(F.col("cart_events").desc(), F.col("product_id").asc_nulls_first())
    )


def monthly_carted_not_purchased(ev: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month, the products added to a cart that nobody bought that month."""
    t = F.col("event_type")
    per_user = (
        ev.where(t.isin(CART, PURCHASE) & F.col("event_time").isNotNull())
        .groupBy(month_key(F.col("event_time")).alias("month"), "product_id", "user_id")
        .agg(F.count_if(t == CART).alias("carts"), F.count_if(t == PURCHASE).alias("buys"))
    )
    per_product = per_user.groupBy("month", "product_id").agg(
        F.sum("carts").alias("cart_events"),
        F.count_if((F.col("carts") > 0) & F.col("user_id").isNotNull()).alias("cart_users"),
        F.sum("buys").alias("buys"),
    )
    return (
        per_product.where((F.col("cart_events") > 0) & (F.col("buys") == 0))
        .select("month", "product_id", "cart_events", "cart_users")
        .orderBy("month", F.col("cart_events").desc(), "product_id")
    )


def repeat_buyer_share_by_category(ev: DataFrame) -> DataFrame:
    """Per category and ``yyyy-MM`` month, the share of buyers who bought in the category in an earlier month.

    Each buyer's months in a category are a short set, so one aggregation finds
    both the months and the first of them.
    """
    bought = purchases(ev).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    months = bought.groupBy("category_id", "user_id").agg(F.collect_set(month_key(F.col("event_time"))).alias("months"))
    per_month = months.select("category_id", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = per_month.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("month") > F.col("first")).alias("repeat_buyers")
    )
    return counts.withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


def brand_monthly_revenue(ev: DataFrame, n: int = 10) -> DataFrame:
    """Per ``yyyy-MM`` month, the brands with the most purchase revenue and their share.

    ``rank`` is the dense rank of revenue within the month (ranks up to ``n``
    are kept); a null brand is a brand of its own.  ``month_share`` divides by
    the month's revenue over all brands.
    """
    return brand_monthly_revenue_from(purchase_totals(ev, ("brand", "date")), n)


def brand_monthly_revenue_from(totals: DataFrame, n: int = 10) -> DataFrame:
    """``brand_monthly_revenue`` rolled up from dated purchase totals that include the brand."""
    per_brand = totals.where(F.col("date").isNotNull()).groupBy(month_key(F.col("date")).alias("month"), "brand").agg(
        F.sum("revenue").alias("revenue"), F.sum("n").alias("purchases")
    )
    in_month = Window.partitionBy("month")
    ranked = per_brand.withColumn("rank", F.dense_rank().over(in_month.orderBy(F.col("revenue").desc())))
    ranked = ranked.withColumn("month_revenue", F.sum("revenue").over(in_month))
    return (
        ranked.where(F.col("rank") <= n)
        .select(
            "month",
            F.col("rank").cast("int"),
            "brand",
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
            F.col("purchases").cast("bigint").alias("purchases"),
            safe_ratio(F.col("revenue"), F.col("month_revenue")).alias("month_share"),
        )
        .orderBy(*_asc("month", "rank", "brand"))
    )


# --- DuckDB check queries ------------------------------------------------------
TOP_CATEGORIES_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
cat AS (SELECT category_id, count(*) AS n, sum(price) AS rev FROM p GROUP BY category_id),
prod AS (SELECT category_id, product_id, count(*) AS n, sum(price) AS rev FROM p GROUP BY category_id, product_id),
best AS (SELECT *, max(n) OVER (PARTITION BY category_id) AS mx FROM prod),
codes AS (SELECT DISTINCT category_id, product_id, category_code FROM p)
SELECT c.category_id, k.category_code, c.n AS count_purchase_category,
       CAST(c.rev AS DECIMAL(20,2)) AS sales_category, b.product_id AS best_selling_product_id,
       b.n AS count_purchase_product, CAST(b.rev AS DECIMAL(20,2)) AS sales_product,
       CASE WHEN c.rev = 0 THEN NULL ELSE CAST(b.rev AS DOUBLE) / CAST(c.rev AS DOUBLE) END AS category_sales_per
FROM best b JOIN cat c ON c.category_id = b.category_id
JOIN codes k ON k.category_id = b.category_id AND k.product_id = b.product_id
WHERE b.n = b.mx
ORDER BY count_purchase_category DESC, c.category_id, best_selling_product_id, k.category_code NULLS FIRST
LIMIT 10
"""

REPEAT_PURCHASES_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT product_id, brand, strftime(event_time, '%Y-%m') AS month, user_id, user_session
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL),
rec AS (SELECT product_id, brand, month, user_id,
               count(DISTINCT user_session) + max(CASE WHEN user_session IS NULL THEN 1 ELSE 0 END) AS r
        FROM p GROUP BY product_id, brand, month, user_id),
bands AS (SELECT product_id, brand, month,
                 count(*) FILTER (WHERE r <= 15) AS users_2_15,
                 count(*) FILTER (WHERE r > 15 AND r <= 30) AS users_16_30,
                 count(*) FILTER (WHERE r > 30) AS users_over_30
          FROM rec WHERE r >= 2 GROUP BY product_id, brand, month),
ranked AS (SELECT *, users_2_15 + users_16_30 + users_over_30 AS total_recurrence,
                  dense_rank() OVER (PARTITION BY month ORDER BY users_2_15 + users_16_30 + users_over_30 DESC) AS rk
           FROM bands)
SELECT month, CAST(rk AS INTEGER) AS rank, product_id, brand, users_2_15, users_16_30, users_over_30, total_recurrence
FROM ranked WHERE rk <= 10
ORDER BY month, rank, product_id, brand NULLS FIRST
"""

MONTHLY_PRODUCT_SALES_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT product_id, category_id, brand, strftime(event_time, '%Y-%m') AS month, price
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL),
km AS (SELECT product_id, category_id, brand, month, sum(price) AS t FROM p GROUP BY ALL),
mt AS (SELECT month, sum(t) AS all_products FROM km GROUP BY month),
kt AS (SELECT product_id, category_id, brand, sum(t) AS total FROM km GROUP BY ALL
       ORDER BY total DESC, product_id, category_id, brand NULLS FIRST LIMIT 20),
g AS (SELECT *, unnest((SELECT list(month) FROM mt)) AS month FROM kt)
SELECT g.product_id, g.category_id, g.brand, g.month,
       CAST(coalesce(km.t, 0) AS DECIMAL(20,2)) AS month_total,
       CASE WHEN mt.all_products = 0 THEN NULL
            ELSE CAST(coalesce(km.t, 0) AS DOUBLE) / CAST(mt.all_products AS DOUBLE) END AS month_share,
       CAST(g.total AS DECIMAL(20,2)) AS total_sales_product
FROM g JOIN mt ON mt.month = g.month
LEFT JOIN km ON km.product_id = g.product_id AND km.category_id = g.category_id
            AND km.brand IS NOT DISTINCT FROM g.brand AND km.month = g.month
ORDER BY total_sales_product DESC, g.product_id, g.category_id, g.brand NULLS FIRST, g.month
"""

_DAILY = f"""{UTC_EVENTS},
d AS (SELECT CAST(event_time AS DATE) AS date, sum(price) AS sales, count(*) AS purchases
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1)"""

DAILY_SALES_TOTALS_SQL = f"""
WITH {_DAILY}
SELECT date, CAST(sales AS DECIMAL(20,2)) AS sales, purchases FROM d ORDER BY date
"""

DAILY_SALES_VARIABILITY_SQL = f"""
WITH {_DAILY}
SELECT CAST(min(sales) AS DECIMAL(20,2)) AS min_sales, CAST(max(sales) AS DECIMAL(20,2)) AS max_sales,
       CAST(max(sales) - min(sales) AS DECIMAL(20,2)) AS range_sales,
       avg(CAST(sales AS DOUBLE)) AS avg_sales, stddev_samp(CAST(sales AS DOUBLE)) AS stddev,
       CASE WHEN avg(CAST(sales AS DOUBLE)) = 0 THEN NULL
            ELSE stddev_samp(CAST(sales AS DOUBLE)) / avg(CAST(sales AS DOUBLE)) END AS coefficient_var
FROM d
"""

TOP_SALES_DAYS_SQL = f"""
WITH {_DAILY},
m AS (SELECT *, (SELECT avg(CAST(sales AS DOUBLE)) FROM d) AS mean FROM d)
SELECT date, CAST(sales AS DECIMAL(20,2)) AS sales, CAST(sales AS DOUBLE) - mean AS deviation,
       CASE WHEN mean = 0 THEN NULL ELSE (CAST(sales AS DOUBLE) - mean) / mean END AS deviation_per
FROM m ORDER BY m.sales DESC, date LIMIT 20
"""

PRICE_VARIATION_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT product_id, category_id, brand, price FROM ev WHERE event_type = 'purchase'),
tot AS (SELECT product_id, category_id, brand, sum(price) AS total_sales FROM p GROUP BY ALL),
dp AS (SELECT DISTINCT product_id, category_id, brand, price FROM p),
st AS (SELECT product_id, category_id, brand, avg(CAST(price AS DOUBLE)) AS avg_price,
              max(price) - min(price) AS range_price, stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
       FROM dp GROUP BY ALL)
SELECT t.product_id, t.category_id, t.brand, CAST(t.total_sales AS DECIMAL(20,2)) AS total_sales, s.avg_price,
       CAST(s.range_price AS DECIMAL(20,2)) AS range_price, s.stddev_price,
       CASE WHEN s.avg_price = 0 THEN NULL ELSE s.stddev_price / s.avg_price END AS coefficient_var
FROM tot t JOIN st s ON s.product_id = t.product_id AND s.category_id = t.category_id
                    AND s.brand IS NOT DISTINCT FROM t.brand
ORDER BY t.total_sales DESC, t.product_id, t.category_id, t.brand NULLS FIRST
LIMIT 20
"""

PRODUCT_CONVERSION_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT product_id, brand,
             count(*) FILTER (WHERE event_type = 'cart') AS cart,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
             count(*) FILTER (WHERE event_type = 'view') AS view
      FROM ev GROUP BY product_id, brand)
SELECT product_id, brand, cart, purchase, view,
       CASE WHEN view = 0 THEN NULL
            ELSE CAST((2000 * purchase + view) // (2 * view) AS DOUBLE) / 1000 END AS sales_views_relation
FROM c ORDER BY purchase DESC, product_id, brand NULLS FIRST LIMIT 10
"""

CATEGORY_PURCHASES_SQL = f"""
WITH {UTC_EVENTS}
SELECT category_id, category_code, count(*) AS sales FROM ev WHERE event_type = 'purchase'
GROUP BY category_id, category_code ORDER BY sales DESC, category_id, category_code NULLS FIRST LIMIT 5
"""

ALL_CATEGORY_PURCHASES_SQL = f"""
WITH {UTC_EVENTS}
SELECT category_id, category_code, count(*) AS sales FROM ev WHERE event_type = 'purchase'
GROUP BY category_id, category_code
"""

CARTED_NOT_PURCHASED_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'cart') AS cart_events,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS cart_users,
             count(*) FILTER (WHERE event_type = 'purchase') AS buys
      FROM ev GROUP BY product_id)
SELECT product_id, cart_events, cart_users FROM c WHERE cart_events > 0 AND buys = 0
ORDER BY cart_events DESC, product_id
"""

MONTHLY_CARTED_NOT_PURCHASED_SQL = f"""
WITH {UTC_EVENTS},
c AS (SELECT strftime(event_time, '%Y-%m') AS month, product_id,
             count(*) FILTER (WHERE event_type = 'cart') AS cart_events,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS cart_users,
             count(*) FILTER (WHERE event_type = 'purchase') AS buys
      FROM ev WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT month, product_id, cart_events, cart_users FROM c WHERE cart_events > 0 AND buys = 0
ORDER BY month, cart_events DESC, product_id
"""

REPEAT_BUYER_SHARE_BY_CATEGORY_SQL = f"""
WITH {UTC_EVENTS},
m AS (SELECT DISTINCT category_id, user_id, strftime(event_time, '%Y-%m') AS month
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL),
r AS (SELECT *, EXISTS (SELECT 1 FROM m e WHERE e.category_id IS NOT DISTINCT FROM m.category_id
                        AND e.user_id = m.user_id AND e.month < m.month) AS again FROM m)
SELECT category_id, month, count(*) AS buyers, count(*) FILTER (WHERE again) AS repeat_buyers,
       count(*) FILTER (WHERE again) / count(*) AS repeat_share
FROM r GROUP BY 1, 2
"""

BRAND_MONTHLY_REVENUE_SQL = f"""
WITH {UTC_EVENTS},
b AS (SELECT strftime(event_time, '%Y-%m') AS month, brand, sum(price) AS revenue, count(*) AS purchases
      FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS rk,
             sum(revenue) OVER (PARTITION BY month) AS month_revenue FROM b)
SELECT month, CAST(rk AS INTEGER) AS rank, brand, CAST(revenue AS DECIMAL(20,2)) AS revenue, purchases,
       CASE WHEN month_revenue = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(month_revenue AS DOUBLE) END
       AS month_share
FROM r WHERE rk <= 10 ORDER BY month, rank, brand NULLS FIRST
"""
