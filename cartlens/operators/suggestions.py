"""What each user is likely to want next, learned from the behaviour of all users."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits below the partition number in Spark's increasing ids.
_ROW_BITS = 33
#: How much a segment's own taste can count against what all users like.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column with numbers from 0 without gaps.

    Rows are numbered inside their partitions and then moved behind those of the partitions before, so
    no task sees all values.  A checkpoint keeps the numbers when an executor is lost.
    """
    values = rows.select(column).distinct().withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", _ROW_BITS)
    parts = values.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # one row a partition
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("part", before.alias("before"))
    place = F.col("at") - F.shiftleft(F.col("part"), _ROW_BITS) + F.col("before")
    return values.withColumn("part", part).join(F.broadcast(parts), "part").select(column, place.cast("int").alias(f"{column}_number"))


def user_segments(dealt: DataFrame, segments: int, factors: int) -> DataFrame:
    """user_id and the segment of users with like interests, from rows of user_id, product_id and events.

    Alternating least squares give each user ``factors`` hidden interests, and users are split again and again by their
    direction, so that how much a user does has no say.  Few different users give fewer segments.
    """
    users, products = numbered(dealt, "user_id"), numbered(dealt, "product_id")
    rows = dealt.join(users, "user_id").join(products, "product_id")
    rows = rows.select("user_id_number", "product_id_number", F.log2(F.col("events") + 1).cast("float").alias("strength"))
    learner = ALS(rank=factors, implicitPrefs=True, seed=1, userCol="user_id_number", itemCol="product_id_number", ratingCol="strength")
    interests = learner.fit(rows).userFactors.select(F.col("id").alias("user_id_number"), array_to_vector("features").alias("raw"))
    interests = Normalizer(inputCol="raw", outputCol="features").transform(interests).drop("raw").checkpoint()
    found = BisectingKMeans(k=segments, seed=1, predictionCol="segment").fit(interests).transform(interests)
    return found.join(users, "user_id_number").select("user_id", "segment")


def _lists(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` best products of each segment for every weight in ``WEIGHTS``, from users by segment and product.

    A product's score mixes its share of the segment's users with its share of all.
    """
    popular = counts.groupBy("product_id").agg(F.sum("users").alias("all_users"))
    # Products that a segment lacks can only be on its list if they are popular with everybody.
    most = popular.orderBy(F.desc("all_users"), "product_id").limit(n).select("product_id")
    fill = counts.select("segment").distinct().join(F.broadcast(most)).withColumn("users", F.lit(0).cast("bigint"))
    offered = counts.unionByName(fill).groupBy("segment", "product_id").agg(F.max("users").alias("users")).join(popular, "product_id")
    own = F.col("users") / F.sum("users").over(Window.partitionBy("segment"))
    offered = offered.withColumn("own", own).join(F.broadcast(popular.agg(F.sum("all_users").alias("total"))))  # one row
    offered = offered.withColumn("weight", F.explode(F.array(*map(F.lit, WEIGHTS))))
    score = F.col("weight") * F.col("own") + (1 - F.col("weight")) * F.col("all_users") / F.col("total")
    best = Window.partitionBy("weight", "segment").orderBy(F.desc(score), F.desc("all_users"), "product_id")
    offered = offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return offered.select("weight", "segment", "rank", "product_id")


def product_suggestions(ev: DataFrame, n: int = 10, segments: int = 8, factors: int = 8) -> DataFrame:
    """The ``n`` products that each user is likeliest to want, likeliest first: user_id, rank, product_id.

    Users are put into segments of like interests (see :func:`user_segments`), and each segment has one list,
    so users are never paired with the catalogue.  How much a segment's own taste counts against what is
    popular with everybody is learned: a tenth of the pairs of user and product is held out, and the weight
    whose lists hold most of them is taken.  Products that a user already knows can be suggested, as
    shoppers come back.  A user gets fewer than ``n`` only if there are fewer products; without events the
    result is empty.  Rows without a user or product are left out.
    """
    dealt = ev.where("user_id is not null and product_id is not null").groupBy("user_id", "product_id").agg(F.count("*").alias("events"))
    # One product of each user always stays, so that everybody has a segment.
    kept = F.min("product_id").over(Window.partitionBy("user_id")) == F.col("product_id")
    dealt = dealt.withColumn("held_out", ~kept & (F.pmod(F.xxhash64("user_id", "product_id"), F.lit(10)) == 0)).checkpoint()
    if dealt.isEmpty():
        return dealt.select("user_id", F.lit(1).alias("rank"), "product_id")
    known = dealt.where("not held_out")
    members = user_segments(known, segments, factors).checkpoint()
    # Held-out products keep a row, without users, so that a short catalogue is offered whole.
    users = F.count_if(~F.col("held_out")).alias("users")
    lists = _lists(dealt.join(members, "user_id").groupBy("segment", "product_id").agg(users), n).checkpoint()
    found = dealt.where("held_out").join(members, "user_id").groupBy("segment", "product_id").agg(F.count("*").alias("found"))
    found = found.join(F.broadcast(lists), ["segment", "product_id"]).groupBy("weight").agg(F.sum("found").alias("found"))
    weight = found.orderBy(F.desc("found"), F.desc("weight")).first()
    lists = lists.where(F.col("weight") == (weight["weight"] if weight else WEIGHTS[-1])).drop("weight")
    return members.join(F.broadcast(lists), "segment").select("user_id", "rank", "product_id")  # n rows a segment


def before_latest_month(ev: DataFrame) -> DataFrame:
    """The events before the latest calendar month that has any, which is left for judging what was learned."""
    latest = ev.agg(F.max(F.date_trunc("month", "event_time"))).scalar()
    return ev.where(F.col("event_time") < latest)
