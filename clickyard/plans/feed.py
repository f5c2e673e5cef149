"""Batch jobs that parse, validate, publish and generate the text feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.columns import parse_schema
from clickyard.functions.events import (
    FEED_END,
    FEED_START,
    MAX_PRICE,
    PURCHASE,
    has_event_type,
)
from clickyard.functions.times import truncate_to_date
from clickyard.operators.feed import (
    EVENT_SCHEMA,
    REJECTED_SCHEMA,
    filter_before_first_bad_line,
    find_first_bad_lines,
    parse_valid_events,
    parse_lines,
    recover_events,
    count_resends_by_span,
    check_round_trip,
)
from clickyard.sinks.layout import (
    data_files,
    read_with_file_paths,
    write_split,
    write_table,
)
from clickyard.sinks.quarantine import (
    OUTPUT_COL,
    accepted_path,
    reconcile_row_counts,
    quarantine_path,
    route_feed,
    write_routed,
)
from clickyard.sinks.text_feed import write_text_feed
from clickyard.sources.fitted import events_from_profile, save_profile
from clickyard.sources.synthetic import generate_uniform_events
from clickyard.sources.tables import FEED_LINES, SHOP_EVENTS, read_parquet_or_empty
from clickyard.workspace import new_temp_path, materialize


def feed_batch_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored feed into typed events in one batch, e.g. for a backfill."""
    return parse_valid_events(FEED_LINES.read(spark, data_dir))


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid events and quarantine invalid lines; return the rejected lines with reasons."""
    output_dir = output_dir or new_temp_path(spark, "quarantine")
    write_split(
        route_feed(parse_lines(FEED_LINES.read(spark, data_dir))),
        output_dir,
        [OUTPUT_COL],
    )
    return read_parquet_or_empty(spark, quarantine_path(output_dir), REJECTED_SCHEMA)


def feed_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from lines that contain concatenated records or a decimal comma."""
    return recover_events(FEED_LINES.read(spark, data_dir))


def feed_resend_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time spans over which lines are resent, to size the deduplication window."""
    return count_resends_by_span(FEED_LINES.read(spark, data_dir))


def feed_strict_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each connection's events up to its first invalid line, and report its progress."""
    output_dir = output_dir or new_temp_path(spark, "strict-gate")
    lines = FEED_LINES.read(spark, data_dir)
    first_bad_lines = materialize(find_first_bad_lines(parse_lines(lines)))
    accepted = parse_lines(filter_before_first_bad_line(lines, first_bad_lines))
    write_table(
        accepted.select("connection_id", *parse_schema(EVENT_SCHEMA).names), output_dir
    )

    written = read_parquet_or_empty(spark, output_dir, "connection_id bigint")
    return (
        lines.groupBy("connection_id")
        .agg(F.count("*").alias("line_count"))
        .join(written.groupBy("connection_id").count(), "connection_id", "left")
        .join(first_bad_lines, "connection_id", "left")
        .select(
            "connection_id",
            "line_count",
            F.zeroifnull("count").alias("accepted_lines"),
            "first_bad_line_id",
            F.col("first_bad_reason").alias("reason"),
        )
    )


def feed_to_day_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Load the feed into a table partitioned by event day; return per-partition statistics."""
    output_dir = output_dir or new_temp_path(spark, "day-table")
    lines = FEED_LINES.read(spark, data_dir)
    parsed = parse_lines(lines).withColumn("event_day", truncate_to_date("ts"))
    write_routed(
        route_feed(parsed, "event_day"), output_dir, "event_day", files_per_folder
    )
    reconcile_row_counts(spark, output_dir, lines.count())
    return (
        read_with_file_paths(
            spark, accepted_path(output_dir), f"{EVENT_SCHEMA}, event_day date"
        )
        .groupBy("event_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_event_type(PURCHASE)).alias("purchases"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            data_files(),
        )
    )


def feed_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event round-trips through the line format, and the reason if not."""
    return check_round_trip(SHOP_EVENTS.read(spark, data_dir))


def event_feed_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shop events as text under ``feed``, and unserializable ones under ``set_aside``."""
    output_dir = output_dir or new_temp_path(spark, "published")
    events = SHOP_EVENTS.read(spark, data_dir)
    published = write_text_feed(events, f"{output_dir}/feed", f"{output_dir}/set_aside")
    return published.select("event_id", "line")


def event_feed_generate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a uniform synthetic feed that matches the shop's event count, for load tests."""
    count = SHOP_EVENTS.read(spark, data_dir).count()
    return generate_feed(
        spark, output_dir or new_temp_path(spark, "generated"), count, seed=seed
    )


def fitted_feed_generate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save a profile of the shop's skew, event timing and prices, and generate events from it."""
    output_dir = output_dir or new_temp_path(spark, "profile")
    save_profile(SHOP_EVENTS.read(spark, data_dir), output_dir)
    return events_from_profile(spark, output_dir, seed=seed)


def generate_feed(
    spark: SparkSession,
    path: str,
    count: int,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    max_price: float = MAX_PRICE,
    seed: int = 0,
) -> DataFrame:
    """Write ``count`` uniform events to ``path`` as feed lines, and return the events."""
    events = generate_uniform_events(spark, count, start, end, max_price, seed)
    write_text_feed(events, path)
    return events
