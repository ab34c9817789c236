"""Schemas and constants of the shop event log."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of an event row, in stored order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

PRICE_TYPE = T.DecimalType(10, 2)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", PRICE_TYPE, True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Narrow events of the split layout: product attributes live in a product table.
FACT_COLUMNS = ("event_type", "date_time", "user_id", "user_session", "product_id", "price")
PRODUCT_COLUMNS = ("id", "category_id", "category_code", "brand")

# Event types the reports count; any other type is ignored by them.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
REMOVE = "remove_from_cart"
FUNNEL_TYPES = (VIEW, CART, PURCHASE)

# Labels written in place of missing values when events are prepared.
UNKNOWN_BRAND = "unknown"
UNSPECIFIED_CATEGORY = "not specified"

# Session outcome labels, from the furthest funnel step reached.
SESSION_PURCHASE = "purchase"
SESSION_CART = "cart_view_only"
SESSION_VIEW = "view_only"
SESSION_LABELS = (SESSION_PURCHASE, SESSION_CART, SESSION_VIEW)

# The raw columns of one line of an event CSV file.
RAW_LINE_COLUMNS = ("file_name", "line_no", "line")
