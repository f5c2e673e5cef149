"""Parsing JSON messages against a declared schema and diagnosing the resulting nulls.

``from_json`` silently returns null for a value that does not fit its declared type, such as three
billion in an ``int`` field. These operators distinguish such data loss from missing values.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from clickyard.columns import parse_schema, with_column_evaluated_once
from clickyard.functions.json_text import (
    PARSER_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    parse_top_level_fields,
    fit_to_parser_limits,
)
from clickyard.functions.times import truncate_to_date

# The schema expected from producers, and a version widened to 64-bit integers.
DECLARED_SCHEMA = "foo string, number int"
WIDE_SCHEMA = "foo string, number bigint"

_PARSEABLE_PAYLOAD_COL = "_readable_payload"
_NUMERIC_TYPES = ("int", "bigint", "double")


def fits_int32(number: Column) -> Column:
    return number.between(-(2**31), 2**31 - 1)


def parse_messages(messages: DataFrame, schema: str | StructType) -> DataFrame:
    """Add one column per ``schema`` field, parsed from ``payload``. Never fails on malformed input.

    ``status`` is ``clean``, ``mismatch`` (a value does not fit its declared type; only that value
    is null), ``not_object`` or ``blank``. The last two leave all fields null. There is no limit on
    nesting depth or on the length of field names and values.
    """
    return _parse_payloads(messages, parse_schema(schema)).drop(_PARSEABLE_PAYLOAD_COL)


def classify_numbers(messages: DataFrame) -> DataFrame:
    """Add ``foo``, the 64-bit ``number`` and the ``outcome`` of parsing it as a 32-bit integer.

    Outcomes are ``fits``, ``needs_64_bits``, ``too_large``, ``wrong_type``, ``missing``,
    ``not_object`` and ``blank``. Only payloads that fail the first parse are parsed again.
    """
    status, number = F.col("status"), F.col("number")
    # Quoted and unquoted integers parse to the same string, but only unquoted ones parse as double.
    is_large_integer = _parse_field("number", "string").rlike(
        r"\A-?[0-9]{19,}\z"
    ) & F.isnotnull(_parse_field("number", "double"))
    outcome = (
        F.when(status.isin("blank", "not_object"), status)
        .when(fits_int32(number), "fits")
        .when(number.isNotNull(), "needs_64_bits")
        .when(status == "clean", "missing")
        .when(is_large_integer, "too_large")
        .otherwise("wrong_type")
    )
    parsed_df = _parse_payloads(messages, parse_schema(WIDE_SCHEMA))
    return with_column_evaluated_once(parsed_df, "outcome", outcome).drop(
        "status", _PARSEABLE_PAYLOAD_COL
    )


def count_outcomes_by_producer(messages: DataFrame) -> DataFrame:
    """Count messages by producer and outcome, with the first message id as an example."""
    return (
        classify_numbers(messages)
        .groupBy("producer", "outcome")
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def daily_overflows(messages: DataFrame) -> DataFrame:
    """Count messages and int32 overflows per producer and day, with the first overflow time."""
    is_overflow = F.col("outcome").isin("needs_64_bits", "too_large")
    return (
        classify_numbers(messages)
        .groupBy("producer", truncate_to_date("received_at").alias("arrival_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_overflow).alias("overflows"),
            F.min(F.when(is_overflow, F.col("received_at"))).alias("first_overflow_at"),
        )
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Count the observed types of each top-level field and infer their narrowest common type."""
    type_counts_df = (
        messages.select(
            F.inline(parse_top_level_fields(F.col("payload"))).alias(
                "field_name", "value"
            )
        )
        .withColumn("kind", F.schema_of_variant("value"))
        .groupBy(
            "field_name",
            _infer_value_type(F.col("value"), F.col("kind")).alias("value_type"),
        )
        .agg(F.count("*").alias("messages"))
    )
    # Window partitions are small: each field has one row per type, at most eight.
    observed_types = F.collect_set("value_type").over(Window.partitionBy("field_name"))
    non_null_types = F.array_remove(observed_types, "null")
    field_type = (
        F.when(
            F.size(non_null_types) <= 1,
            F.coalesce(F.get(non_null_types, 0), F.lit("null")),
        )
        .when(
            F.exists(
                non_null_types, lambda type_name: ~type_name.isin(*_NUMERIC_TYPES)
            ),
            "mixed",
        )
        .when(F.array_contains(non_null_types, "double"), "double")
        .otherwise("bigint")
    )
    return type_counts_df.withColumn("field_type", field_type)


def _parse_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    parseable_payload = fit_to_parser_limits(F.col("payload"), schema)
    messages = with_column_evaluated_once(
        messages, _PARSEABLE_PAYLOAD_COL, parseable_payload
    )
    # Each overflow throws a costly exception in Spark's parser, so read int fields as bigint.
    int_field_names = [
        field.name for field in schema if field.dataType == IntegerType()
    ]
    widened_fields = (
        StructField(f.name, LongType()) if f.name in int_field_names else f
        for f in schema
    )
    read_schema = StructType(
        [*widened_fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    record = F.col("_read")
    has_overflow = reduce(
        operator.or_,
        (~fits_int32(record[name]) for name in int_field_names),
        F.lit(False),
    )
    # Spark flags both type mismatches and syntax errors as corrupt, and may return partial results.
    # Reparsing with no data fields distinguishes them, since that can only fail on syntax.
    status = (
        F.when(record.isNull(), "blank")
        .when(
            record[CORRUPT_RECORD_COLUMN].isNull(),
            F.when(has_overflow, "mismatch").otherwise("clean"),
        )
        .when(_parse_field(CORRUPT_RECORD_COLUMN, "string").isNull(), "mismatch")
        .otherwise("not_object")
    )
    field_values = {name: record[name] for name in schema.names}
    field_values |= {
        name: F.when(fits_int32(record[name]), record[name].cast("int"))
        for name in int_field_names
    }
    parsed_df = with_column_evaluated_once(
        messages,
        "_read",
        F.from_json(_PARSEABLE_PAYLOAD_COL, read_schema, PARSER_OPTIONS),
    )
    is_object = F.col("status").isin("clean", "mismatch")
    return with_column_evaluated_once(parsed_df, "status", status).select(
        *messages.columns,
        *(F.when(is_object, value).alias(name) for name, value in field_values.items()),
        "status",
    )


def _parse_field(name: str, data_type: str) -> Column:
    return F.from_json(_PARSEABLE_PAYLOAD_COL, f"{name} {data_type}", PARSER_OPTIONS)[
        name
    ]


def _infer_value_type(value: Column, variant_type: Column) -> Column:
    is_int32 = fits_int32(F.try_variant_get(value, "$", "bigint"))
    return (
        F.when(variant_type == "BIGINT", F.when(is_int32, "int").otherwise("bigint"))
        .when(variant_type.isin("STRING", "BOOLEAN"), F.lower(variant_type))
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("double")
    )
