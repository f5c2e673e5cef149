"""Conversion between feed lines and typed events. Parsing supports batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.columns import with_column_evaluated_once
from clickyard.functions.events import EVENT_FIELDS, TEXT_FIELDS
from clickyard.functions.lines import (
    extract_bracketed_records,
    format_line,
    has_line_break,
    parse_price,
    parse_time,
    split_line,
    normalize_decimal_comma,
)
from clickyard.functions.times import delay_band, truncate_to_hour, micros_between
from clickyard.operators.lookup import join_lookup

# Output schemas for valid and rejected lines.
EVENT_SCHEMA = (
    "line_id bigint, raw_ts string, ts timestamp_ntz, customer_id string, event_type string, "
    "product_id string, price double"
)
REJECTED_SCHEMA = (
    "line_id bigint, connection_id bigint, line string, field_count int, reason string"
)

# Rejection reasons.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_PRICE = "bad_price"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the event columns parsed from ``line``. Never fails on malformed input.

    A line is valid if it has five fields and the last is numeric; its ``reason`` is then null. The
    first four fields are not validated. ``raw_ts`` holds the original timestamp string, and ``ts``
    is null if that is not a valid timestamp in the feed's format.
    """
    fields = F.col("_fields")
    field_count = F.coalesce(F.array_size(fields), F.lit(0))
    has_valid_field_count = field_count == len(EVENT_FIELDS)
    split_df = with_column_evaluated_once(lines, "_fields", split_line(F.col("line")))
    with_price_df = with_column_evaluated_once(
        split_df, "price", F.when(has_valid_field_count, parse_price(F.get(fields, 4)))
    )
    return with_price_df.select(
        *lines.columns,
        F.get(fields, 0).alias("raw_ts"),
        parse_time(F.get(fields, 0)).alias("ts"),
        *(
            F.get(fields, index).alias(name)
            for index, name in enumerate(TEXT_FIELDS, start=1)
        ),
        "price",
        field_count.alias("field_count"),
        F.when(~has_valid_field_count, REASON_FIELD_COUNT)
        .when(F.isnull("price"), REASON_BAD_PRICE)
        .alias("reason"),
    )


def parse_valid_events(lines: DataFrame) -> DataFrame:
    """Return the events parsed from valid lines, with their ``line_id``."""
    return (
        parse_lines(lines)
        .filter(F.isnull("reason"))
        .select("line_id", "raw_ts", *EVENT_FIELDS)
    )


def recover_events(lines: DataFrame) -> DataFrame:
    """Recover events from malformed lines in a feed or its quarantine table.

    ``repair`` is ``framing`` for a record concatenated with another or surrounded by extra
    characters, and ``decimal_comma`` for one whose price was normalized. A record must have both
    brackets and a valid timestamp, so truncated prices and error message fragments are excluded.
    """
    rejected_df = parse_lines(lines.select("line_id", "line")).filter(
        F.isnotnull("reason")
    )
    records = F.posexplode(extract_bracketed_records(F.col("line"))).alias(
        "place", "record"
    )
    repaired_df = rejected_df.select("line_id", records).withColumn(
        "line", normalize_decimal_comma(F.col("record"))
    )
    repair_type = F.when(F.col("line") == F.col("record"), "framing").otherwise(
        "decimal_comma"
    )
    recovered_df = parse_lines(repaired_df).filter(
        F.isnull("reason") & F.isnotnull("ts")
    )
    return recovered_df.select(
        "line_id",
        (F.col("place") + 1).alias("record_no"),
        repair_type.alias("repair"),
        *EVENT_FIELDS,
    )


def count_resends_by_span(lines: DataFrame) -> DataFrame:
    """Count duplicated valid lines by the time between their first and last arrival.

    A one-day deduplication window would miss resends in the longer bands. Malformed lines are
    excluded because heartbeats and error messages repeat without being resends.
    """
    span = micros_between(F.min("received_at"), F.max("received_at"))
    resent_df = (
        parse_lines(lines)
        .filter(F.isnull("reason"))
        .groupBy("line")
        .agg((F.count("*") - 1).alias("resends"), span.alias("span"))
        .filter(F.col("resends") > 0)
    )
    return resent_df.groupBy(delay_band(F.col("span")).alias("band")).agg(
        F.count("*").alias("resent_lines"),
        F.sum("resends").alias("resends"),
        F.max("span").alias("max_span_micros"),
    )


def hourly_health(lines: DataFrame) -> DataFrame:
    """Count valid and rejected lines by arrival hour."""
    reason = F.col("reason")
    return (
        parse_lines(lines)
        .groupBy(truncate_to_hour("received_at").alias("arrival_hour"))
        .agg(
            F.count_if(reason.isNull()).alias("good_lines"),
            F.count_if(reason == REASON_BAD_PRICE).alias("bad_price"),
            F.count_if(reason == REASON_FIELD_COUNT).alias("bad_field_count"),
        )
    )


def find_first_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the arrival time, id and reason of each connection's first rejected line, if any."""
    earliest = F.min(F.struct("received_at", "line_id", "reason"))
    return (
        parsed_df.filter(F.isnotnull("reason"))
        .groupBy("connection_id")
        .agg(
            earliest["received_at"].alias("first_bad_at"),
            earliest["line_id"].alias("first_bad_line_id"),
            earliest["reason"].alias("first_bad_reason"),
        )
    )


def filter_before_first_bad_line(
    lines: DataFrame, first_bad_df: DataFrame
) -> DataFrame:
    """Keep lines before their connection's first bad line. ``first_bad_df`` must be materialized."""
    received_at = F.col("received_at")
    first_bad_at = F.col("first_bad_at")
    is_before_cutoff = (received_at < first_bad_at) | (
        (received_at == first_bad_at) & (F.col("line_id") < F.col("first_bad_line_id"))
    )
    joined_df = join_lookup(
        lines, first_bad_df.drop("first_bad_reason"), ["connection_id"], stored=True
    )
    return joined_df.filter(first_bad_at.isNull() | is_before_cutoff).select(
        lines.columns
    )


def check_round_trip(events: DataFrame) -> DataFrame:
    """Serialize each distinct event to a line, parse it back, and compare the five fields."""
    serialized_df = events.select(
        "event_id",
        F.struct(*EVENT_FIELDS).alias("original"),
        F.when(~has_line_break(), format_line()).alias("line"),
    )
    outcome = (
        F.when(F.isnull("line"), "unsendable")
        .when(F.isnotnull("reason"), F.col("reason"))
        .when(F.struct(*EVENT_FIELDS) == F.col("original"), "intact")
        .otherwise("changed")
    )
    # Duplicates have the same outcome, so deduplicate last and shuffle only two columns.
    return (
        parse_lines(serialized_df)
        .select("event_id", outcome.alias("outcome"))
        .distinct()
    )
