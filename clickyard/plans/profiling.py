"""Data profiling jobs: sampling, validation, event lateness and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.events import EVENT_FIELDS, parse_customer_number
from clickyard.functions.times import truncate_to_date
from clickyard.operators.copies import deduplicate_by_id
from clickyard.operators.events import compute_lateness_profile, with_violations
from clickyard.operators.percentiles import approximate_time_bounds
from clickyard.operators.sampling import (
    estimate_totals,
    get_first_rows,
    sample_by_key,
    sample_rows,
)
from clickyard.operators.skew import (
    profile_bucket_distribution,
    forecast_partition_keys,
    find_hot_keys,
    split_oversized_buckets,
)
from clickyard.sinks.layout import write_split
from clickyard.sinks.quarantine import OUTPUT_COL, quarantine_path, route_rows
from clickyard.sources.tables import ID_RECORDS, SHOP_EVENTS, read_parquet_or_empty
from clickyard.workspace import new_temp_path


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 records with the smallest ids."""
    first_rows = get_first_rows(ID_RECORDS.read(spark, data_dir), ["id"])
    return first_rows.select("id", "row_no", "slice_id", "note")


def sample_two_percent(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Return a 2% random sample of the records."""
    return sample_rows(ID_RECORDS.read(spark, data_dir), seed=seed)


def sample_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic sample of about 2% of customers."""
    events = SHOP_EVENTS.read(spark, data_dir).select("event_id", *EVENT_FIELDS)
    return sample_by_key(events, "customer_id")


def sample_estimated_totals(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Estimate the row count and price sum per event type from a 2% sample."""
    return estimate_totals(SHOP_EVENTS.read(spark, data_dir), seed=seed)


def event_domain_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid events, quarantine invalid ones and return one row per field violation."""
    output_dir = output_dir or new_temp_path(spark, "validated")
    events = deduplicate_by_id(SHOP_EVENTS.read(spark, data_dir), "event_id")
    validated = with_violations(events)
    routed = route_rows(
        validated, F.size("violations") == 0, events.columns, validated.columns
    )
    write_split(routed, output_dir, [OUTPUT_COL])
    quarantined = read_parquet_or_empty(
        spark, quarantine_path(output_dir), validated.schema
    )
    return quarantined.select("event_id", F.inline("violations"))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order events to show what a watermark would drop."""
    return compute_lateness_profile(SHOP_EVENTS.read(spark, data_dir))


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 timestamp boundaries that split events into 100 similarly sized ranges."""
    return approximate_time_bounds(SHOP_EVENTS.read(spark, data_dir), "ts")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that each account for at least 1% of rows."""
    return find_hot_keys(
        SHOP_EVENTS.read(spark, data_dir), ["customer_id", "product_id"]
    )


def partition_key_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partition count, file count and NameNode memory per candidate partition key."""
    candidates = {
        "event_type": [F.col("event_type")],
        "customer_id": [F.col("customer_id")],
        "product_id": [F.col("product_id")],
        "event_day": [truncate_to_date("ts")],
        "event_day_customer": [truncate_to_date("ts"), F.col("customer_id")],
    }
    return forecast_partition_keys(SHOP_EVENTS.read(spark, data_dir), candidates)


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row distribution across 20 customer buckets and the top customer in each."""
    distribution = profile_bucket_distribution(
        SHOP_EVENTS.read(spark, data_dir), parse_customer_number()
    )
    return distribution.withColumnsRenamed(
        {"keys": "customers", "top_key": "top_customer"}
    )


def adaptive_bucket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customer buckets in two until each holds at most 1% of rows or a single customer."""
    buckets = split_oversized_buckets(
        SHOP_EVENTS.read(spark, data_dir), parse_customer_number()
    )
    return buckets.withColumnRenamed("keys", "customers")
