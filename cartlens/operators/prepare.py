"""Cleaning, sampling, extracts and the split product layout."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.checksql import UTC_EVENTS

from cartlens.functions import month_key, unit_hash
from cartlens.schema import EVENT_COLUMNS, UNKNOWN_BRAND, UNSPECIFIED_CATEGORY

# Copies of one row are expanded in chunks of this size, each chunk in its own
# task, so a row repeated millions of times never lands in a single task.
_COPY_CHUNK = 100_000


def equal_rows_together(rows: DataFrame) -> DataFrame:
    """The same rows, dealt out by all their values, so that equal ones are in one task.

    For finding repeats among rows that mostly differ.  Spark would otherwise combine the rows of
    each file split first, which saves little and holds the whole split in a task's memory.
    """
    return rows.repartition(*rows.columns)


def drop_duplicate_events(ev: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine event columns (nulls equal)."""
    return equal_rows_together(ev.select(*EVENT_COLUMNS)).distinct()


def fill_missing_labels(ev: DataFrame) -> DataFrame:
    """Null ``brand`` becomes ``unknown`` and null ``category_code`` ``not specified``."""
    return ev.withColumns(
        {
            "brand": F.coalesce(F.col("brand"), F.lit(UNKNOWN_BRAND)),
            "category_code": F.coalesce(F.col("category_code"), F.lit(UNSPECIFIED_CATEGORY)),
        }
    )


def _resolve_seed(seed: int | None) -> int:
    return random.SystemRandom().randrange(1 << 62) if seed is None else int(seed)


def sample_events(ev: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Keep each row, and each copy of a repeated row, independently with ``fraction``.

    With a seed, the decision for a copy is a hash of the seed, the row's values
    and the copy's number among equal rows, so the sample is the same however
    the input is partitioned.  Equal rows are first counted and then expanded
    again in bounded chunks, so a heavily repeated row is spread over many tasks.
    Rows that occur once are decided before that, and only kept ones move on.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if seed is None:
        # Without a seed nothing has to be repeatable: Spark's own Bernoulli
        # sample keeps each row independently, inside the scan, with no shuffle.
        return ev.select(*EVENT_COLUMNS).sample(withReplacement=False, fraction=fraction)
    s = int(seed)
    cols = [F.col(c) for c in EVENT_COLUMNS]
    counted = equal_rows_together(ev.select(*EVENT_COLUMNS)).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    first_kept = unit_hash(s, *cols, F.lit(0).cast("bigint")) < F.lit(float(fraction))
    chunks = counted.where((F.col("copies") > 1) | first_kept).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / F.lit(_COPY_CHUNK))))
    ).repartition(F.xxhash64(F.lit(s), *cols, F.col("chunk")))
    first = F.col("chunk") * F.lit(_COPY_CHUNK)
    last = F.least(F.col("copies"), first + F.lit(_COPY_CHUNK)) - 1
    copies = chunks.withColumn("copy_no", F.explode(F.sequence(first, last)))
    return copies.where(unit_hash(s, *cols, F.col("copy_no")) < F.lit(float(fraction))).select(*EVENT_COLUMNS)


def sample_distinct_rows(rows: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with ``fraction``, by a hash of its values.

    Meant for rows already made distinct; rows that are equal share a decision.
    """
    s = _resolve_seed(seed)
    return rows.where(unit_hash(s, *[F.col(c) for c in rows.columns]) < F.lit(float(fraction)))


def session_sample(ev: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Keep whole sessions: each distinct ``user_session`` (null included) with ``fraction``.

    A narrow filter: the decision is a hash of the seed and the session id, so
    no shuffle is needed and the sample does not depend on partitioning.
    """
    s = _resolve_seed(seed)
    return ev.where(unit_hash(s, F.col("user_session")) < F.lit(float(fraction))).select(*EVENT_COLUMNS)


def prepare_events(raw: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Deduplicate, fill missing labels, then sample each remaining row with ``fraction``.

    The sampling hash is taken over the row before its labels are filled, so
    two rows that only become equal by filling are still sampled independently.
    """
    s = _resolve_seed(seed)
    distinct = drop_duplicate_events(raw)
    keep = unit_hash(s, *[F.col(c) for c in EVENT_COLUMNS]) < F.lit(float(fraction))
    return fill_missing_labels(distinct.where(keep))


def pseudonymise(ev: DataFrame, secret: bytes) -> DataFrame:
    """The events with user and session ids replaced by keyed digests (HMAC-SHA-256).

    Equal ids get equal pseudonyms under one secret; without it nobody can compute them.  A null
    id stays null.  The secret is part of the query plan, so keep plans and event logs private.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))

    def pseudonym(kind: str, c: str):
        message = F.concat(F.lit(kind), F.col(c).cast("string")).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    kept = [c for c in EVENT_COLUMNS if c not in ("user_id", "user_session")]
    return ev.select(*kept, pseudonym("user:", "user_id").alias("user_pseudonym"), pseudonym("session:", "user_session").alias("session_pseudonym"))


#: Characters of a session id by which events are counted before a month is cut.
SESSION_PREFIX = 4


def monthly_extract(ev: DataFrame, n: int = 3000) -> DataFrame:
    """The first ``n`` events of each ``yyyy-MM`` month in session order, with positions.

    Rows are ordered by session, then by the other eight columns, all ascending
    with nulls first; repeated rows count separately.

    Events are first counted by month and the beginning of their session id, in all
    tasks.  These counts tell which beginnings can hold the first ``n`` events, and
    only their events are shuffled and put in order.
    """
    # A prefix never sorts after a longer id that a later one starts; a missing session shares the empty prefix.
    start = F.coalesce(F.substring("user_session", 1, SESSION_PREFIX), F.lit(""))
    rows = ev.where(F.col("event_time").isNotNull()).withColumns({"month": month_key(F.col("event_time")), "session_start": start})
    counts = rows.groupBy("month", "session_start").agg(F.count(F.lit(1)).alias("events"))
    earlier = Window.partitionBy("month").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    leading = counts.withColumn("earlier", F.coalesce(F.sum("events").over(earlier), F.lit(0))).where(F.col("earlier") < n)
    # At most n beginnings a month are left, whatever the size of the log.
    rows = rows.join(F.broadcast(leading.select("month", "session_start")), ["month", "session_start"], "left_semi")
    order = ["user_session", *[c for c in EVENT_COLUMNS if c != "user_session"]]
    w = Window.partitionBy("month").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        rows.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("month", F.col("position").cast("int"), *EVENT_COLUMNS)
    )


def split_events(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The split layout: narrow event facts and the distinct product rows.

    Facts keep one row per event (``event_time`` renamed ``date_time``); the
    product table has one row per distinct (id, category_id, category_code,
    brand), so a product that moved category has several rows.
    """
    facts = ev.select(
        "event_type", F.col("event_time").alias("date_time"), "user_id", "user_session", "product_id", "price"
    )
    products = ev.select(F.col("product_id").alias("id"), "category_id", "category_code", "brand").distinct()
    return facts, products


def latest_product_rows(products: DataFrame) -> DataFrame:
    """One catalog row per id: the greatest (category_id, category_code, brand), nulls lowest."""
    return products.groupBy("id").agg(
        F.max(F.struct("category_id", "category_code", "brand")).alias("attrs")
    ).select(
        F.col("id").alias("product_id"),
        F.col("attrs.category_id").alias("category_id"),
        F.col("attrs.category_code").alias("category_code"),
        F.col("attrs.brand").alias("brand"),
    )


def parse_local_time(text: F.Column) -> F.Column:
    """Parse ISO-8601 local time with milliseconds and offset to the UTC instant."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def attach_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rebuild nine-column events from split-layout facts and a product table.

    Each id takes its greatest catalog row, so every fact row yields exactly one
    event; unknown ids get null attributes.  The reduced catalog is small and
    adaptive execution broadcasts it when its measured size allows, otherwise
    the join is a sort-merge join with skewed product keys split.
    """
    catalog = latest_product_rows(products)
    joined = facts.join(catalog, "product_id", "left")
    time = F.col("date_time")
    if dict(facts.dtypes).get("date_time") == "string":
        time = parse_local_time(time)
    return joined.select(
        time.cast("timestamp").alias("event_time"),
        "event_type",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        F.col("price").cast("decimal(10,2)").alias("price"),
        "user_id",
        "user_session",
    )


# --- DuckDB check queries ------------------------------------------------------

EVENTS_SQL = f"""
WITH {UTC_EVENTS}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM ev
"""

DROP_DUPLICATE_EVENTS_SQL = f"""
WITH {UTC_EVENTS}
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM ev
"""

FILL_MISSING_LABELS_SQL = f"""
WITH {UTC_EVENTS}
SELECT event_time, event_type, product_id, category_id, coalesce(category_code, 'not specified') AS category_code,
       coalesce(brand, 'unknown') AS brand, price, user_id, user_session
FROM ev
"""

MONTHLY_EXTRACT_SQL = f"""
WITH {UTC_EVENTS},
r AS (SELECT strftime(event_time, '%Y-%m') AS month,
             row_number() OVER (PARTITION BY strftime(event_time, '%Y-%m')
                                ORDER BY user_session NULLS FIRST, event_time NULLS FIRST, event_type NULLS FIRST,
                                         product_id NULLS FIRST, category_id NULLS FIRST, category_code NULLS FIRST,
                                         brand NULLS FIRST, price NULLS FIRST, user_id NULLS FIRST) AS position,
             event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
      FROM ev WHERE event_time IS NOT NULL)
SELECT month, CAST(position AS INTEGER) AS position, event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM r WHERE position <= 3000
"""

SPLIT_PRODUCTS_SQL = """
SELECT DISTINCT product_id AS id, category_id, category_code, brand FROM shop_events
"""

ATTACH_PRODUCTS_SQL = """
WITH c AS (SELECT id, category_id, category_code, brand,
                  row_number() OVER (PARTITION BY id ORDER BY category_id DESC NULLS LAST,
                                     category_code DESC NULLS LAST, brand DESC NULLS LAST) AS k
           FROM product_catalog)
SELECT timezone('UTC', try_strptime(f.date_time, '%Y-%m-%dT%H:%M:%S.%g%z')) AS event_time, f.event_type,
       f.product_id, c.category_id, c.category_code, c.brand, f.price, f.user_id, f.user_session
FROM event_facts f LEFT JOIN c ON c.id = f.product_id AND c.k = 1
"""

LATEST_PRODUCT_STATE_SQL = f"""
WITH {UTC_EVENTS},
r AS (SELECT product_id, category_id, category_code, brand, price, event_time AS last_seen,
             row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC NULLS LAST,
                                category_id DESC NULLS LAST, category_code DESC NULLS LAST,
                                brand DESC NULLS LAST, price DESC NULLS LAST) AS k
      FROM ev WHERE event_time IS NOT NULL)
SELECT product_id, category_id, category_code, brand, price, last_seen FROM r WHERE k = 1
"""
