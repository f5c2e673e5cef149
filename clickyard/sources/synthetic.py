"""Deterministic synthetic clickstream data of any size, with uniformly distributed fields."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.events import (
    CUSTOMER_PREFIX,
    EVENT_TYPES,
    FEED_END,
    FEED_START,
    MAX_PRICE,
    PRODUCT_PREFIX,
    NUM_PRODUCTS,
)
from clickyard.functions.numbers import random_fraction, random_integer
from clickyard.functions.times import add_millis

CUSTOMERS = 100
EVENTS_PER_TASK = 5_000_000


def generate_event_numbers(
    spark: SparkSession, count: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``event_no`` from 0 to ``count - 1``. Default partitioning scales with ``count``."""
    if count < 0:
        raise ValueError("cannot make a negative number of events")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, count // EVENTS_PER_TASK
    )
    return spark.range(0, count, numPartitions=partitions).toDF("event_no")


def generate_uniform_events(
    spark: SparkSession,
    count: int,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    max_price: float = MAX_PRICE,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``count`` events with :func:`generate_random_events`.

    The generated values do not depend on ``partitions``.
    """
    return generate_random_events(
        generate_event_numbers(spark, count, partitions), start, end, max_price, seed
    )


def generate_random_events(
    event_numbers: DataFrame,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    max_price: float = MAX_PRICE,
    seed: int = 0,
) -> DataFrame:
    """Generate one event per ``event_no``, with independent, uniformly distributed fields.

    Accepts a batch or streaming DataFrame. Timestamps have millisecond precision and range from
    ``start`` to ``end``, inclusive. Prices are below ``max_price``. Each event is deterministic
    given its number and the seed.
    """
    if end < start or not max_price > 0:
        raise ValueError("need start <= end and max_price > 0")
    event_no = F.col("event_no")

    def random_index(salt: str, num_choices: int) -> Column:
        return random_integer(event_no, seed, salt, num_choices)

    num_timestamps = (end - start) // timedelta(milliseconds=1) + 1
    event_type = F.get(
        F.lit(list(EVENT_TYPES)), random_index("type", len(EVENT_TYPES)).cast("int")
    )
    return event_numbers.select(
        event_no,
        add_millis(start, random_index("time", num_timestamps)).alias("ts"),
        _prefixed_id(CUSTOMER_PREFIX, random_index("customer", CUSTOMERS) + 1).alias(
            "customer_id"
        ),
        event_type.alias("event_type"),
        _prefixed_id(PRODUCT_PREFIX, random_index("product", NUM_PRODUCTS) + 1).alias(
            "product_id"
        ),
        (random_fraction(event_no, seed, "price") * max_price).alias("price"),
    )


def _prefixed_id(prefix: str, number: Column) -> Column:
    return F.concat(F.lit(prefix), number.cast("string"))
