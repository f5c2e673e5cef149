"""Jobs that parse and audit JSON messages whose numbers may not fit the declared type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.columns import parse_schema
from clickyard.functions.numbers import bucket_index
from clickyard.operators.messages import (
    DECLARED_SCHEMA,
    WIDE_SCHEMA,
    classify_numbers,
    profile_field_types,
    fits_int32,
    count_outcomes_by_producer,
    parse_messages,
)
from clickyard.sinks.layout import data_files, read_with_file_paths
from clickyard.sinks.quarantine import (
    accepted_path,
    reconcile_row_counts,
    route_rows,
    write_routed,
)
from clickyard.sources.tables import JSON_MESSAGES
from clickyard.workspace import new_temp_path


def json_typed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages with the declared schema; numbers that overflow int32 become null."""
    parsed = parse_messages(JSON_MESSAGES.read(spark, data_dir), DECLARED_SCHEMA)
    return parsed.select("message_id", "foo", "number")


def json_wide_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages with ``number`` widened to int64 and flag values that overflow int32."""
    parsed = parse_messages(JSON_MESSAGES.read(spark, data_dir), WIDE_SCHEMA)
    overflows_int32 = fits_int32(F.col("number")).eqNullSafe(False)
    return parsed.select(
        "message_id", "foo", "number", overflows_int32.alias("lost_as_int")
    )


def json_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by producer and by the parse outcome of their ``number`` field."""
    return count_outcomes_by_producer(JSON_MESSAGES.read(spark, data_dir))


def json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the messages' fields and value types, and infer a schema type for each field."""
    return profile_field_types(JSON_MESSAGES.read(spark, data_dir))


def json_bucket_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Load messages into buckets by ``number``, quarantine nulls and return per-bucket stats."""
    output_dir = output_dir or new_temp_path(spark, "message-buckets")
    messages = JSON_MESSAGES.read(spark, data_dir)
    schema = parse_schema(f"message_id bigint, {WIDE_SCHEMA}, bucket_no int")
    classified = classify_numbers(messages).withColumns(
        {"bucket_no": bucket_index("number"), "reason": F.col("outcome")}
    )
    routed = route_rows(
        classified, F.isnotnull("number"), schema.names, [*messages.columns, "reason"]
    )
    write_routed(routed, output_dir, "bucket_no", files_per_folder)
    reconcile_row_counts(spark, output_dir, messages.count())
    return (
        read_with_file_paths(spark, accepted_path(output_dir), schema)
        .groupBy("bucket_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.sum(F.col("number").cast("decimal(38,0)")).alias("number_sum"),
            data_files(),
        )
    )
