"""How shoppers get to a purchase and what follows: touchpoints, paths, waits, product moves and baskets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS
from cartlens.operators.sales import purchases
from cartlens.schema import CART, PURCHASE, VIEW


#: Rounds of ranking between two checkpoints.
ROUNDS = 4


def purchase_touchpoints(ev: DataFrame) -> DataFrame:
    """Each purchase with the times at which its user last viewed the product and last put it in the cart.

    Views and cart additions at the purchase's own second count as before it; without any the time is
    null.  Only pairs of user and product with a purchase are ordered, which leaves out crawlers.
    """
    bought = purchases(ev).select("user_id", "product_id").distinct()
    rows = ev.where(F.col("event_type").isin(VIEW, CART, PURCHASE)).join(bought, ["user_id", "product_id"], "left_semi")
    until = Window.partitionBy("user_id", "product_id").orderBy("event_time")
    until = until.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def last(kind: str):
        return F.max(F.when(F.col("event_type") == kind, F.col("event_time"))).over(until)

    rows = rows.withColumns({"last_view_time": last(VIEW), "last_cart_time": last(CART)}).where(F.col("event_type") == PURCHASE)
    return rows.select(
        "user_id", "product_id", "user_session", "price", F.col("event_time").alias("purchase_time"), "last_view_time", "last_cart_time"
    )


def time_to_next_purchase(ev: DataFrame) -> DataFrame:
    """Survival table of the days between a buyer's purchase days.

    A wait without a next purchase is cut off at the last day of the log.  ``still_waiting`` is the
    product-limit (Kaplan-Meier) estimate of the share of waits that last longer than ``days``.
    """
    end = ev.agg(F.max(F.to_date("event_time"))).scalar()
    days = purchases(ev).where("user_id is not null and event_time is not null").select("user_id", F.to_date("event_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    waits = days.select("day", following.alias("following")).groupBy("day", "following").agg(F.count("*").alias("n"))
    returned = F.col("following").isNotNull()
    waits = waits.groupBy(F.datediff(F.coalesce("following", end), "day").alias("days")).agg(
        F.sum(F.when(returned, F.col("n")).otherwise(0)).alias("ended"), F.sum(F.when(returned, 0).otherwise(F.col("n"))).alias("cut_off")
    )
    # From here on there is one row for each number of days at most.
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    waits = waits.withColumn("running", F.sum(F.col("ended") + F.col("cut_off")).over(longer))
    left = F.product(1 - F.col("ended") / F.col("running")).over(shorter)
    return waits.select("days", "running", "ended", "cut_off", left.alias("still_waiting"))


def _needed(total: int, share: float) -> int:
    """Occurrences that make up at least ``share`` of ``total``, two at least."""
    return max(2, math.ceil(share * total - 1e-9))


def baskets_bought_together(ev: DataFrame, share: float = 0.0005) -> DataFrame:
    """Sets of products that at least ``share`` of all buyers (and two) bought, and what the rest of a set says about each.

    A basket is everything that one user bought.  One row for each frequent set of two or more and each
    of its products: ``confidence`` is the share of the buyers of ``product_ids`` who also bought
    ``next_product_id``, ``lift`` compares it with that product's share among all buyers.
    """
    bought = purchases(ev).where("user_id is not null and product_id is not null")
    baskets = bought.groupBy("user_id").agg(F.collect_set("product_id").alias("items"))
    baskets = baskets.select("items").persist()
    total = baskets.count()
    least = (_needed(total, share) - 0.5) / max(total, 1)
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, least)).fit(baskets).freqItemsets
    found = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).persist()
    found.count()
    baskets.unpersist()
    pairs = found.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("next_product_id"))
    pairs = pairs.withColumn("product_ids", F.array_remove("items", F.col("next_product_id")))
    of_rest = found.select(F.col("items").alias("product_ids"), F.col("baskets").alias("rest"))
    of_next = found.where(F.size("items") == 1).select(F.col("items")[0].alias("next_product_id"), F.col("baskets").alias("own"))
    confidence = F.col("baskets") / F.col("rest")
    return pairs.join(of_rest, "product_ids").join(of_next, "next_product_id").select(
        "product_ids", "next_product_id", "baskets", (F.col("baskets") / total).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("own") / total)).alias("lift"),
    )


def common_paths_to_purchase(ev: DataFrame, share: float = 0.01) -> DataFrame:
    """Orders of categories that at least ``share`` of all buying sessions (and two) pass through before their first purchase.

    A path's categories differ from one step to the next and follow each other at strictly later times;
    other categories may lie between.  Stretches of a session in one category count once, so the
    length of a session hardly matters.
    """
    events = ev.where("user_session is not null and event_time is not null and category_id is not null")
    first = purchases(events).groupBy("user_session").agg(F.min("event_time").alias("bought_at"))
    steps = events.join(first, "user_session").where("event_time <= bought_at")
    steps = steps.groupBy("user_session", "event_time").agg(F.array_sort(F.collect_set("category_id")).alias("here"))
    order = Window.partitionBy("user_session").orderBy("event_time")
    steps = steps.withColumn("before", F.lag("here").over(order)).where("before is null or size(here) > 1 or here <> before")
    paths = F.array_sort(F.collect_list(F.struct("event_time", "here")))
    sessions = steps.groupBy("user_session").agg(F.transform(paths, lambda s: s["here"]).alias("sequence")).select("sequence").persist()
    total = sessions.count()
    least = (_needed(total, share) - 0.5) / max(total, 1)
    found = PrefixSpan(minSupport=min(1.0, least), maxPatternLength=1000).findFrequentSequentialPatterns(sessions)
    path, length = F.flatten("sequence"), F.size("sequence")
    found = found.where((length > 1) & (F.size(path) == length)).select(path.alias("path"), F.col("freq").alias("sessions"))
    stays = F.exists(F.sequence(F.lit(1), F.size("path") - 1), lambda i: F.get("path", i) == F.get("path", i - 1))
    return found.where(~stays).select("path", "sessions", (F.col("sessions") / total).alias("share"))


def product_moves(ev: DataFrame) -> DataFrame:
    """source, target and how often a session went from one product directly to another."""
    order = Window.partitionBy("user_session").orderBy("event_time", "product_id")
    rows = ev.where("user_session is not null and product_id is not null")
    rows = rows.select(F.lag("product_id").over(order).alias("source"), F.col("product_id").alias("target"))
    return rows.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("moves"))


def product_transition_rank(ev: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, most_rounds: int = 200) -> DataFrame:
    """PageRank of products over the moves between them, with the moves to and from each product.

    Ranks are computed in rounds of joins until no rank changes by more than ``tolerance`` of itself; each
    few rounds are a checkpoint, so lineage stays short and the graph is never collected.
    """
    moves = product_moves(ev).checkpoint()
    out = moves.groupBy(F.col("source").alias("product_id")).agg(F.sum("moves").alias("moves_out"))
    into = moves.groupBy(F.col("target").alias("product_id")).agg(F.sum("moves").alias("moves_in"))
    products = out.join(into, "product_id", "full").na.fill(0).checkpoint()
    total = products.count()
    if not total:
        return products.select("product_id", "moves_in", "moves_out", F.lit(0.0).alias("rank"))
    shares = moves.join(out, moves["source"] == out["product_id"]).select("source", "target", (F.col("moves") / F.col("moves_out")).alias("part"))
    shares = shares.checkpoint()
    # Most moves come and go in equal numbers, so the moves to a product are close to its rank.
    whole = products.agg(F.sum("moves_in")).scalar()
    ranks = products.withColumn("rank", F.col("moves_in") / whole)
    sinks = products.where("moves_out = 0").select("product_id")
    for _ in range(0, most_rounds, ROUNDS):
        for _ in range(ROUNDS):
            given = shares.join(ranks.select(F.col("product_id").alias("source"), "rank"), "source")
            given = given.groupBy(F.col("target").alias("product_id")).agg(F.sum(F.col("rank") * F.col("part")).alias("given"))
            idle = ranks.join(sinks, "product_id", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("idle"))
            new = (1 - damping) / total + damping * (F.coalesce("given", F.lit(0.0)) + F.col("idle") / total)
            ranks = ranks.select("product_id", "moves_in", "moves_out", F.col("rank").alias("before")).join(given, "product_id", "left")
            ranks = ranks.join(F.broadcast(idle)).select("product_id", "moves_in", "moves_out", "before", new.alias("rank"))  # one row
        ranks = ranks.checkpoint()
        if ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] <= tolerance:
            break
    return ranks.select("product_id", "moves_in", "moves_out", "rank")


# --- DuckDB check queries ------------------------------------------------------

PURCHASE_TOUCHPOINTS_SQL = f"""
WITH {UTC_EVENTS},
p AS (SELECT * FROM ev WHERE event_type = 'purchase')
SELECT user_id, product_id, user_session, price, event_time AS purchase_time,
       (SELECT max(e.event_time) FROM ev e WHERE e.event_type = 'view' AND e.user_id = p.user_id
           AND e.product_id = p.product_id AND e.event_time <= p.event_time) AS last_view_time,
       (SELECT max(e.event_time) FROM ev e WHERE e.event_type = 'cart' AND e.user_id = p.user_id
           AND e.product_id = p.product_id AND e.event_time <= p.event_time) AS last_cart_time
FROM p
"""

TIME_TO_NEXT_PURCHASE_SQL = f"""
WITH {UTC_EVENTS},
d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM ev WHERE event_type = 'purchase'),
w AS (SELECT day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS following FROM d),
n AS (SELECT date_diff('day', day, coalesce(following, (SELECT max(CAST(event_time AS DATE)) FROM ev))) AS days,
             count(following) AS ended, count(*) - count(following) AS cut_off FROM w GROUP BY 1),
r AS (SELECT *, (SELECT sum(m.ended + m.cut_off) FROM n m WHERE m.days >= n.days) AS running FROM n)
SELECT days, CAST(running AS BIGINT) AS running, ended, cut_off,
       (SELECT product(1 - m.ended / m.running) FROM r m WHERE m.days <= r.days) AS still_waiting
FROM r
"""
