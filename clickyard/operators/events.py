"""Validation, sequencing and aggregation of typed shop events.

Rows with the same ``event_id`` are duplicates. Operators that deduplicate use an aggregation, so
duplicates are partially removed map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.functions.events import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    REMOVE_FROM_CART,
    get_validation_rules,
    has_event_type,
    has_valid_price,
)
from clickyard.functions.times import (
    truncate_to_date,
    delay_band,
    truncate_to_hour,
    micros_between,
)
from clickyard.operators.lookup import join_lookup, split_by_hot_keys
from clickyard.operators.ordering import with_row_number
from clickyard.operators.running import (
    running_row_number,
    previous_value,
    running_max,
    running_sum,
    with_running_values,
    with_running_values_in_small_groups,
)
from clickyard.session import get_parallelism


def with_violations(events: DataFrame) -> DataFrame:
    """Add ``violations``: a ``(field_name, problem)`` struct per field that fails validation."""
    checks = [
        F.when(
            ~rule.eqNullSafe(True),
            F.struct(
                F.lit(field).alias("field_name"),
                F.when(F.isnull(field), "missing")
                .otherwise("invalid")
                .alias("problem"),
            ),
        )
        for field, rule in get_validation_rules().items()
    ]
    return events.withColumn("violations", F.array_compact(F.array(*checks)))


def with_time_sequence(events: DataFrame) -> DataFrame:
    """Number all rows by event time, globally and per day. Null timestamps sort first."""
    numbered_df = with_row_number(events.select("event_id", "ts"), ["ts", "event_id"])
    dated_df = numbered_df.withColumn("day", truncate_to_date("ts"))
    day_offsets_df = dated_df.groupBy("day").agg(F.min("row_no").alias("first_of_day"))
    day_row_no = F.col("row_no") - F.col("first_of_day") + 1
    return join_lookup(dated_df, day_offsets_df, ["day"]).select(
        "row_no", "event_id", "ts", day_row_no.alias("day_row_no")
    )


def with_customer_sequence(events: DataFrame) -> DataFrame:
    """Return each event's per-customer sequence number, previous event type and time gap.

    Only hot customer keys are range-partitioned. All others need a single shuffle, shared by the
    deduplication and the window.
    """
    partition_by = ["customer_id"]
    order_by = ["ts", "event_id"]
    running_values = {
        "seq_no": running_row_number(),
        "previous_type": previous_value("event_type"),
        "previous_ts": previous_value("ts"),
    }
    customer_events_df = events.dropna(subset=["customer_id", "ts"]).select(
        *partition_by, *order_by, "event_type"
    )
    hot_df, non_hot_df = split_by_hot_keys(customer_events_df, partition_by)
    non_hot_df = non_hot_df.repartition(
        get_parallelism(events.sparkSession), *partition_by
    )
    sequenced_df = with_running_values(
        hot_df.distinct(), order_by, running_values, partition_by
    ).unionByName(
        with_running_values_in_small_groups(
            non_hot_df.distinct(), order_by, running_values, partition_by
        )
    )
    return sequenced_df.select(
        "event_id",
        "customer_id",
        "seq_no",
        "previous_type",
        micros_between(F.col("previous_ts"), F.col("ts")).alias("gap_micros"),
    )


def compute_running_revenue(events: DataFrame) -> DataFrame:
    """Return validly priced purchases with a global running count and revenue by event time."""
    purchases_df = (
        events.filter(has_event_type(PURCHASE) & F.isnotnull("ts") & has_valid_price())
        .select("event_id", "ts", "price")
        .distinct()
    )
    running_values = {
        "purchase_no": running_row_number(),
        "running_total": running_sum("price"),
    }
    return with_running_values(purchases_df, ["ts", "event_id"], running_values)


def compute_lateness_profile(events: DataFrame) -> DataFrame:
    """Count events by lateness relative to the maximum event time logged so far.

    This is the lag that a watermark delay is compared with. Events timestamped after they were
    logged get a separate band and do not advance the maximum; otherwise a single skewed clock
    would make all other events appear late.
    """
    valid_ts = F.when(F.col("ts") <= F.col("logged_at"), F.col("ts"))
    deduplicated_df = events.select(
        "event_id", "logged_at", F.isnull("ts").alias("no_time"), valid_ts.alias("ts")
    ).distinct()
    lateness_df = with_running_values(
        deduplicated_df, ["logged_at", "event_id"], {"newest": running_max("ts")}
    ).select("no_time", micros_between(F.col("ts"), F.col("newest")).alias("lateness"))
    lateness = F.col("lateness")
    band = (
        F.when(F.col("no_time"), "no_time")
        .when(lateness.isNull(), "ahead")
        .when(lateness == 0, "in_order")
        .otherwise(delay_band(lateness))
    )
    return lateness_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("event_count"),
        F.max("lateness").alias("max_lateness_micros"),
    )


def compute_customer_totals(events: DataFrame) -> DataFrame:
    """Aggregate counts by type, spend and latest event time per customer. Does not deduplicate."""
    return (
        events.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(has_event_type(PAGE_VIEW)).alias("page_views"),
            F.count_if(has_event_type(ADD_TO_CART)).alias("cart_adds"),
            F.count_if(has_event_type(REMOVE_FROM_CART)).alias("cart_removes"),
            F.count_if(has_event_type(PURCHASE)).alias("purchases"),
            _sum_price_if(has_event_type(PURCHASE) & has_valid_price()).alias("spend"),
            F.max("ts").alias("last_ts"),
        )
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count rows and sum valid prices by event hour and type."""
    return (
        events.filter(F.isnotnull("ts"))
        .groupBy(truncate_to_hour("ts").alias("event_hour"), "event_type")
        .agg(
            F.count("*").alias("row_count"),
            _sum_price_if(has_valid_price()).alias("price_sum"),
        )
    )


def get_latest_cart_events(events: DataFrame) -> DataFrame:
    """Return the latest add, removal or purchase by event time for each customer and product.

    ``in_cart`` is true if that event is an add. Removals are retained as tombstones: in streaming,
    they prevent an older, late-arriving add from putting the product back in the cart.
    """
    cart_events_df = events.filter(
        F.col("event_type").isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)
    )
    latest = F.max(
        F.struct(
            "ts", "event_id", "price", has_event_type(ADD_TO_CART).alias("in_cart")
        )
    )
    return (
        cart_events_df.dropna(subset=["ts", "customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(
            latest["event_id"].alias("event_id"),
            latest["ts"].alias("added_at"),
            latest["price"].alias("price"),
            latest["in_cart"].alias("in_cart"),
        )
    )


def _sum_price_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("price")).otherwise(0.0))
