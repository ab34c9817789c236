"""Reports about products and categories: the category tree, price changes and the state of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.functions import safe_ratio
from cartlens.operators.sales import PRODUCT_KEY, monthly_product_sales, purchase_totals
from cartlens.schema import PURCHASE, UNSPECIFIED_CATEGORY, VIEW

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def category_tree_sales(ev: DataFrame) -> DataFrame:
    """Purchases and revenue of every path in the category tree, with its share of the path above.

    A purchase counts for its whole dotted code and for each beginning of it.  Codes are summed
    before they are spread over their paths.  Level 0, which all purchases belong to, is the
    parent of the departments and isn't listed.
    """
    code = F.split(F.coalesce("category_code", F.lit(UNSPECIFIED_CATEGORY)), r"\.", -1)
    codes = purchase_totals(ev, ("category_code",)).withColumn("parts", code)
    levels = codes.select("parts", "n", "revenue", F.explode(F.sequence(F.lit(0), F.size("parts"))).alias("level"))
    path = F.when(F.col("level") > 0, F.array_join(F.slice("parts", F.lit(1), F.col("level")), "."))
    above = F.when(F.col("level") > 1, F.array_join(F.slice("parts", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))), "."))
    tree = levels.groupBy(path.alias("path"), above.alias("above"), "level").agg(
        F.sum("n").alias("purchases"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    parents = tree.select(F.col("path").alias("above"), (F.col("level") + 1).alias("level"), F.col("revenue").alias("whole"))
    t, p = tree.where("level > 0").alias("t"), parents.alias("p")
    joined = t.join(p, (F.col("t.level") == F.col("p.level")) & F.col("t.above").eqNullSafe(F.col("p.above")))
    return joined.select("path", "t.level", "purchases", "revenue", safe_ratio(F.col("revenue"), F.col("whole")).alias("parent_share"))


def price_change_impact(ev: DataFrame) -> DataFrame:
    """Each price change of a product, with its views and purchases in the week before and after.

    Events are first summed per product and instant.  Every change then asks for the running
    totals a week earlier, at the change and a week later, and the differences are the counts;
    so a product's instants are passed over once, however many changes it has.
    """
    at, kind = F.unix_micros("event_time"), F.col("event_type")
    instants = ev.where("event_time is not null").groupBy("product_id", at.alias("at")).agg(
        F.max("price").alias("price"), F.count_if(kind == VIEW).alias("views"), F.count_if(kind == PURCHASE).alias("buys")
    )
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("at"))
    changes = instants.withColumn("old_price", before).where("old_price <> price")
    asked = changes.select(
        "product_id", F.explode(F.array(*[F.lit(s * WEEK_MICROS) for s in (-1, 0, 1)])).alias("shift"),
        F.col("at").alias("changed"), "old_price", F.col("price").alias("new_price"),
    )
    asked = asked.withColumn("at", F.col("changed") + F.col("shift"))
    both = instants.drop("price").unionByName(asked, allowMissingColumns=True)
    # A question comes before the events of its own instant, which the totals then leave out.
    past = Window.partitionBy("product_id").orderBy("at", F.col("changed").isNull(), "changed").rowsBetween(Window.unboundedPreceding, 0)
    totals = both.select(
        "product_id", "changed", "shift", "old_price", "new_price",
        *[F.coalesce(F.sum(c).over(past), F.lit(0)).alias(c) for c in ("views", "buys")],
    ).where("changed is not null")

    def total(name: str, sign: int):
        return F.max(F.when(F.col("shift") == sign * WEEK_MICROS, F.col(name)))

    counts = [
        (total(c, end) - total(c, end - 1)).alias(f"{name}_{when}")
        for c, name in (("views", "views"), ("buys", "purchases"))
        for end, when in ((0, "before"), (1, "after"))
    ]
    found = totals.groupBy("product_id", "changed", "old_price", "new_price").agg(*counts)
    return found.select("product_id", F.timestamp_micros("changed").alias("changed_at"), *found.columns[2:])


def catalog_reconciliation(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products that are sold but not listed, listed but never seen, or listed with conflicting attributes."""
    versions = catalog.distinct().groupBy(F.col("id").alias("product_id")).agg(F.count(F.lit(1)).alias("catalog_versions"))
    revenue = F.sum(F.when(F.col("event_type") == PURCHASE, F.col("price")))
    seen = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("events"), revenue.alias("revenue"))
    both = versions.join(seen, "product_id", "full").select(
        "product_id", F.coalesce("catalog_versions", F.lit(0)).alias("catalog_versions"), F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    return both.where("catalog_versions <> 1 or events = 0")


def monthly_sales_side_by_side(ev: DataFrame, months: list[str], n: int = 20) -> DataFrame:
    """Revenue of the ``n`` top-selling products with a total and a share column for each of ``months`` (``yyyy-MM``)."""
    sales = monthly_product_sales(ev, n, months)
    columns = [
        F.max(F.when(F.col("month") == m, F.col(f"month_{what}"))).alias(f"m{m.replace('-', '_')}_{what}")
        for m in months
        for what in ("total", "share")
    ]
    wide = sales.groupBy(*PRODUCT_KEY, "total_sales_product").agg(*columns)
    wide = wide.select(*PRODUCT_KEY, *wide.columns[len(PRODUCT_KEY) + 1 :], "total_sales_product")
    return wide.orderBy(F.desc("total_sales_product"), *[F.asc_nulls_first(c) for c in PRODUCT_KEY])


# --- DuckDB check queries ------------------------------------------------------
CATEGORY_TREE_SALES_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT string_split(coalesce(category_code, 'not specified'), '.') AS parts, price FROM ev WHERE event_type = 'purchase'),
l AS (SELECT parts, price, unnest(range(1, len(parts) + 1)) AS level FROM p),
t AS (SELECT array_to_string(parts[1:level], '.') AS path, level,
             CASE WHEN level > 1 THEN array_to_string(parts[1:level - 1], '.') END AS above,
             count(*) AS purchases, sum(price) AS revenue FROM l GROUP BY 1, 2, 3)
SELECT t.path, t.level, t.purchases, CAST(t.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(t.revenue AS DOUBLE) / nullif(CAST(CASE WHEN t.level = 1 THEN (SELECT sum(price) FROM p) ELSE u.revenue END AS DOUBLE), 0)
       AS parent_share
FROM t LEFT JOIN t u ON u.path = t.above AND u.level = t.level - 1
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH {UTC_EVENTS},
i AS (SELECT product_id, event_time AS moment, max(price) AS price FROM ev GROUP BY 1, 2),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY moment) AS old_price FROM i QUALIFY old_price <> price)
SELECT c.product_id, c.moment AS changed_at, c.old_price, c.price AS new_price,
       count(*) FILTER (WHERE e.event_type = 'view' AND e.event_time < c.moment) AS views_before,
       count(*) FILTER (WHERE e.event_type = 'view' AND e.event_time >= c.moment) AS views_after,
       count(*) FILTER (WHERE e.event_type = 'purchase' AND e.event_time < c.moment) AS purchases_before,
       count(*) FILTER (WHERE e.event_type = 'purchase' AND e.event_time >= c.moment) AS purchases_after
FROM c JOIN ev e ON e.product_id = c.product_id AND e.event_time >= c.moment - INTERVAL 168 HOUR
                AND e.event_time < c.moment + INTERVAL 168 HOUR
GROUP BY 1, 2, 3, 4
"""

CATALOG_RECONCILIATION_SQL = """
WITH v AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, category_id, category_code, brand FROM product_catalog) GROUP BY 1),
f AS (SELECT product_id, count(*) AS events, sum(price) FILTER (WHERE event_type = 'purchase') AS revenue FROM event_facts GROUP BY 1)
SELECT coalesce(id, product_id) AS product_id, coalesce(n, 0) AS catalog_versions, coalesce(events, 0) AS events,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM v FULL JOIN f ON id = product_id WHERE coalesce(n, 0) <> 1 OR events IS NULL
"""

_MONTH_COLUMNS = ",\n".join(
    f"""CAST(coalesce(sum(price) FILTER (WHERE month = '{m}'), 0) AS DECIMAL(20,2)) AS m{m.replace('-', '_')}_total,
    CAST(coalesce(sum(price) FILTER (WHERE month = '{m}'), 0) AS DOUBLE)
      / nullif((SELECT CAST(sum(price) AS DOUBLE) FROM p WHERE month = '{m}'), 0) AS m{m.replace('-', '_')}_share"""
    for m in ("2024-10", "2024-11", "2024-12")
)
MONTHLY_SALES_SIDE_BY_SIDE_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT *, strftime(event_time, '%Y-%m') AS month FROM ev WHERE event_type = 'purchase')
SELECT product_id, category_id, brand, {_MONTH_COLUMNS}, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales_product
FROM p GROUP BY product_id, category_id, brand
ORDER BY total_sales_product DESC, product_id, category_id, brand NULLS FIRST LIMIT 20
"""
