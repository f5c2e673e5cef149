"""Clickstream event fields and their validation rules."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.functions.times import timestamp_literal

TEXT_FIELDS = ("customer_id", "event_type", "product_id")
EVENT_FIELDS = ("ts", *TEXT_FIELDS, "price")

# Allowed values and ranges for the feed.
ADD_TO_CART = "AddToCart"
PURCHASE = "Purchase"
PAGE_VIEW = "PageView"
REMOVE_FROM_CART = "RemoveFromCart"
EVENT_TYPES = (ADD_TO_CART, PURCHASE, PAGE_VIEW, REMOVE_FROM_CART)
CUSTOMER_PREFIX = "CId"
PRODUCT_PREFIX = "PId"
NUM_PRODUCTS = 10000
MAX_PRICE = 100.0
FEED_START = datetime(2024, 1, 1, 0, 0, 0)
FEED_END = datetime(2024, 1, 31, 23, 59, 59)


def has_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def has_valid_price() -> Column:
    """Check that ``0 <= price < MAX_PRICE``. NaN fails, as Spark orders it above every number."""
    return (F.col("price") >= 0) & (F.col("price") < MAX_PRICE)


def parse_id_number(id_column: str, prefix: str) -> Column:
    """Extract the number from an ID of the form prefix plus 1 to 18 digits; null otherwise."""
    is_well_formed = F.col(id_column).rlike(rf"\A{prefix}[0-9]{{1,18}}\z")
    return F.when(
        is_well_formed, F.substr(id_column, F.lit(len(prefix) + 1)).try_cast("bigint")
    )


def parse_customer_number() -> Column:
    return parse_id_number("customer_id", CUSTOMER_PREFIX)


def get_validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each event field."""
    positive_int_pattern = r"[1-9][0-9]*\z"
    return {
        "ts": F.col("ts").between(
            timestamp_literal(FEED_START), timestamp_literal(FEED_END)
        ),
        "customer_id": F.col("customer_id").rlike(
            rf"\A{CUSTOMER_PREFIX}{positive_int_pattern}"
        ),
        "event_type": F.col("event_type").isin(*EVENT_TYPES),
        "product_id": F.col("product_id").rlike(
            rf"\A{PRODUCT_PREFIX}{positive_int_pattern}"
        )
        & (parse_id_number("product_id", PRODUCT_PREFIX) <= NUM_PRODUCTS),
        "price": has_valid_price(),
    }
