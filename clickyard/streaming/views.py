"""Materialized views maintained incrementally by streaming aggregations.

Each view runs a regular aggregation from :mod:`clickyard.operators` in update mode. With map-side
partial aggregation, a hot key shuffles only one row per task. Late data is never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard.operators.events import (
    compute_customer_totals,
    hourly_activity,
    get_latest_cart_events,
)
from clickyard.operators.feed import hourly_health
from clickyard.operators.messages import daily_overflows
from clickyard.sources.tables import FEED_LINES, JSON_MESSAGES, SHOP_EVENTS, Table
from clickyard.streaming.dedup import deduplicate_stream
from clickyard.streaming.runner import start_job
from clickyard.streaming.upserts import DELETED_COL, UpsertTable


@dataclass(frozen=True)
class LiveView:
    """An aggregation over rows with the schema of ``source``, plus its output schema and keys."""

    source: Table
    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    keys: Sequence[str]

    def start(
        self, stream: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, upserting the rows updated by each micro-batch."""
        table = UpsertTable(output_dir, self.schema, self.keys)
        return start_job(
            self.aggregate(stream), output_dir, table.upsert, "update", every
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return UpsertTable(output_dir, self.schema, self.keys).read(spark)


def _deduplicated_customer_totals(events: DataFrame) -> DataFrame:
    customer_events = events.dropna(subset="customer_id").select(
        "event_id", "ts", "customer_id", "event_type", "price"
    )
    return compute_customer_totals(deduplicate_stream(customer_events, "event_id"))


def _cart_changes(events: DataFrame) -> DataFrame:
    return (
        get_latest_cart_events(events)
        .withColumn(DELETED_COL, ~F.col("in_cart"))
        .drop("in_cart")
    )


FEED_HEALTH = LiveView(
    FEED_LINES,
    hourly_health,
    "arrival_hour timestamp_ntz, good_lines bigint, bad_price bigint, bad_field_count bigint",
    ["arrival_hour"],
)
CUSTOMER_TOTALS = LiveView(
    SHOP_EVENTS,
    _deduplicated_customer_totals,
    "customer_id string, event_count bigint, page_views bigint, cart_adds bigint, "
    "cart_removes bigint, purchases bigint, spend double, last_ts timestamp_ntz",
    ["customer_id"],
)
HOURLY_ACTIVITY = LiveView(
    SHOP_EVENTS,
    hourly_activity,
    "event_hour timestamp_ntz, event_type string, row_count bigint, price_sum double",
    ["event_hour", "event_type"],
)
OPEN_CARTS = LiveView(
    SHOP_EVENTS,
    _cart_changes,
    "customer_id string, product_id string, event_id bigint, added_at timestamp_ntz, price double",
    ["customer_id", "product_id"],
)
JSON_OVERFLOWS = LiveView(
    JSON_MESSAGES,
    daily_overflows,
    "producer string, arrival_day date, messages bigint, overflows bigint, "
    "first_overflow_at timestamp_ntz",
    ["producer", "arrival_day"],
)
VIEWS = {
    "feed_health": FEED_HEALTH,
    "customer_totals": CUSTOMER_TOTALS,
    "hourly_activity": HOURLY_ACTIVITY,
    "open_carts": OPEN_CARTS,
    "json_overflows": JSON_OVERFLOWS,
}
