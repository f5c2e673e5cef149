"""Generate a synthetic clickstream with the skew, time distribution and prices of a real one.

A profile consists of four histograms, called facets: customer, product, hour, and event type by
integer price. Within a facet, each value is assigned a range of consecutive integers ("tickets")
whose length is its event count. Events are generated by weighted sampling: draw one random ticket
per facet and select the value whose range contains it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.events import (
    EVENT_FIELDS,
    FEED_END,
    FEED_START,
    has_valid_price,
)
from clickyard.functions.numbers import random_fraction, random_integer, integer_divide
from clickyard.functions.times import (
    EPOCH,
    MILLIS_PER_HOUR,
    truncate_to_hour,
    add_millis,
    timestamp_literal,
    seconds_since_epoch,
)
from clickyard.operators.copies import deduplicate_by_id
from clickyard.operators.running import running_sum, with_running_values
from clickyard.sinks.layout import write_table
from clickyard.sources.synthetic import generate_event_numbers
from clickyard.sources.tables import read_parquet_or_empty

FACETS = ("customer", "product", "hour", "type_price")
PROFILE_SCHEMA = (
    "facet string, label string, bin bigint, first_ticket bigint, last_ticket bigint"
)

_MIN_BLOCKS = 1 << 14
_BLOCKS_PER_CHUNK = 1 << 16


def save_profile(
    events_df: DataFrame,
    path: str,
    start: datetime = FEED_START,
    before: datetime = FEED_END + timedelta(seconds=1),
) -> None:
    """Fit and save a profile from a period's complete, deduplicated events with valid prices."""
    in_period = (F.col("ts") >= timestamp_literal(start)) & (
        F.col("ts") < timestamp_literal(before)
    )
    valid_df = events_df.filter(in_period & has_valid_price()).dropna(
        subset=list(EVENT_FIELDS)
    )
    training_df = deduplicate_by_id(valid_df, "event_id")
    observations = F.array(
        _build_observation("customer", label=F.col("customer_id")),
        _build_observation("product", label=F.col("product_id")),
        _build_observation(
            "hour", bin_no=seconds_since_epoch(truncate_to_hour("ts")) * 1000
        ),
        _build_observation(
            "type_price", label=F.col("event_type"), bin_no=F.floor("price")
        ),
    )
    histograms_df = (
        training_df.select(F.inline(observations))
        .groupBy("facet", "label", "bin")
        .count()
    )
    running_aggs = {"tickets": running_sum("count")}
    cumulative_df = with_running_values(
        histograms_df, ["label", "bin"], running_aggs, by=["facet"]
    )
    profile_df = cumulative_df.select(
        "facet",
        "label",
        "bin",
        (F.col("tickets") - F.col("count")).alias("first_ticket"),
        (F.col("tickets") - 1).alias("last_ticket"),
    )
    write_table(profile_df, path, ["facet"])


def events_from_profile(
    spark: SparkSession, path: str, count: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate events using only a saved profile. ``count`` defaults to the training set size."""
    profile_df = read_parquet_or_empty(spark, path, PROFILE_SCHEMA)
    facet_stats = (
        profile_df.groupBy("facet")
        .agg(F.count("*"), F.max("last_ticket") + 1)
        .collect()
    )
    cardinalities = {facet: value_count for facet, value_count, _ in facet_stats}
    num_tickets = max((ticket_count for _, _, ticket_count in facet_stats), default=0)
    if count and not num_tickets:
        raise ValueError(f"the profile at {path} holds no events")

    event_no = F.col("event_no")
    events_df = generate_event_numbers(spark, num_tickets if count is None else count)
    for facet in FACETS:
        # About one block per value keeps join fan-out low. Tickets are drawn uniformly, so the
        # join key is not skewed even when one customer accounts for a third of the events.
        block_width = num_tickets // max(cardinalities.get(facet, 0), _MIN_BLOCKS) + 1
        ranges_df = _explode_by_block(
            profile_df.filter(F.col("facet") == facet), block_width
        )
        ticket = random_integer(event_no, seed, facet, max(num_tickets, 1))
        join_condition = (
            integer_divide(ticket, block_width) == F.col("block")
        ) & ticket.between(F.col("first_ticket"), F.col("last_ticket"))
        sampled_value = F.struct("label", "bin").alias(facet)
        events_df = events_df.join(ranges_df, join_condition).select(
            *events_df.columns, sampled_value
        )

    offset_millis = random_integer(event_no, seed, "into_hour", MILLIS_PER_HOUR)
    # With 40 bits the sum below is exact, so a price never rounds up into the next bin.
    price_fraction = random_fraction(event_no, seed, "above_bin", bits=40)
    return events_df.select(
        event_no,
        add_millis(EPOCH, F.col("hour.bin") + offset_millis).alias("ts"),
        F.col("customer.label").alias("customer_id"),
        F.col("type_price.label").alias("event_type"),
        F.col("product.label").alias("product_id"),
        (F.col("type_price.bin") + price_fraction).alias("price"),
    )


def _build_observation(
    facet: str, label: Column | None = None, bin_no: Column | None = None
) -> Column:
    return F.struct(
        F.lit(facet).alias("facet"),
        F.lit(label).cast("string").alias("label"),
        F.lit(bin_no).cast("bigint").alias("bin"),
    )


def _explode_by_block(ranges_df: DataFrame, block_width: int) -> DataFrame:
    """Explode each value into one row per block that its ticket range overlaps.

    Frequent values span many blocks, so their blocks are distributed across tasks in chunks.
    """
    first_block = integer_divide(F.col("first_ticket"), block_width)
    last_block = integer_divide(F.col("last_ticket"), block_width)
    chunk_start = F.col("chunk")
    return (
        ranges_df.withColumn(
            "chunk",
            F.explode(F.sequence(first_block, last_block, F.lit(_BLOCKS_PER_CHUNK))),
        )
        .repartition(chunk_start)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _BLOCKS_PER_CHUNK - 1, last_block),
                )
            ),
        )
    )
