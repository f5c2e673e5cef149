"""Jobs that order a table globally without shuffling it into a single partition."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.times import timestamp_literal
from clickyard.operators.events import (
    with_customer_sequence,
    compute_running_revenue,
    with_time_sequence,
)
from clickyard.operators.id_ranges import (
    find_id_gaps,
    number_by_slice,
    group_overlapping_slices,
)
from clickyard.operators.ordering import with_increasing_id, with_row_number
from clickyard.operators.percentiles import exact_percentiles
from clickyard.sinks.maintenance import append_numbered
from clickyard.sources.replay import split_at_boundaries
from clickyard.sources.tables import ID_RECORDS, SHOP_EVENTS, read_parquet_or_empty
from clickyard.workspace import new_temp_path

LOAD_BOUNDARIES = (datetime(2024, 1, 11), datetime(2024, 1, 21))


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers in id order, starting at 1."""
    return with_row_number(ID_RECORDS.read(spark, data_dir).select("id"), ["id"])


def monotonic_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign monotonically increasing ids in source id order; the new ids may have gaps."""
    return with_increasing_id(
        ID_RECORDS.read(spark, data_dir).select("id"), ["id"], "monotonic_id"
    )


def slice_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-slice and global row numbers, assuming slices are disjoint id ranges."""
    return number_by_slice(ID_RECORDS.read(spark, data_dir))


def slice_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group slices that must be sorted together because their id ranges overlap."""
    return group_overlapping_slices(ID_RECORDS.read(spark, data_dir))


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing ids between the minimum and maximum id."""
    return find_id_gaps(ID_RECORDS.read(spark, data_dir))


def event_time_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-day row numbers in event-time order."""
    return with_time_sequence(SHOP_EVENTS.read(spark, data_dir))


def customer_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's events, adding the previous event's type and the time since it."""
    return with_customer_sequence(SHOP_EVENTS.read(spark, data_dir))


def running_purchase_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop-wide running purchase count and revenue at each purchase."""
    return compute_running_revenue(SHOP_EVENTS.read(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of finite prices over deduplicated events."""
    finite_price_events = SHOP_EVENTS.read(spark, data_dir).filter(
        F.abs("price") < float("inf")
    )
    prices = finite_price_events.select("event_id", "price").distinct()
    return exact_percentiles(prices, "price").withColumnRenamed("rank", "price_rank")


def row_number_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Load events incrementally by ``logged_at``, continuing from the existing row numbers."""
    output_dir = output_dir or new_temp_path(spark, "numbered")
    batches = split_at_boundaries(
        SHOP_EVENTS.read(spark, data_dir),
        "logged_at",
        [timestamp_literal(boundary) for boundary in cuts],
    )
    for load_no, batch in enumerate(batches, start=1):
        tagged_batch = batch.withColumn("load_no", F.lit(load_no))
        append_numbered(
            tagged_batch, output_dir, "event_id", ["ts", "event_id"], cut_by="logged_at"
        )
    return read_parquet_or_empty(
        spark, output_dir, "event_id bigint, load_no int, row_no bigint"
    )
