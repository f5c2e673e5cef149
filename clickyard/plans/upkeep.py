"""Maintenance jobs that run on an existing table and report the resulting statistics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.times import truncate_to_date
from clickyard.operators.file_costs import compute_dataset_costs
from clickyard.operators.messages import fits_int32, parse_messages
from clickyard.sinks.layout import data_files, read_with_file_paths, write_table
from clickyard.sinks.maintenance import compact_table, merge_new_rows, widen_column
from clickyard.sinks.swap import recover_pending_swap
from clickyard.sources.inventory import list_all_files
from clickyard.sources.tables import FILE_LISTING, read_parquet_or_empty
from clickyard.workspace import materialize


def compact_messages(spark: SparkSession, table: str) -> DataFrame:
    """Compact a messages table and return before/after stats per ``arrival_day`` partition."""
    before_df = _snapshot_daily_stats(spark, table, "arrival_day")
    compact_table(spark, table, "arrival_day")
    after_df = (
        read_with_file_paths(spark, table, "payload string, arrival_day date")
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
            data_files().alias("files_after"),
        )
    )
    return _join_daily_stats(before_df, after_df, "arrival_day").select(
        "arrival_day",
        "rows_before",
        "rows_after",
        "payload_bytes",
        "files_before",
        "files_after",
    )


def merge_late_events(
    batch_df: DataFrame, table: str, files_per_folder: int = 1
) -> DataFrame:
    """Merge a batch's new events into a table and report rows added per ``event_day`` partition."""
    spark = batch_df.sparkSession
    before_df = _snapshot_daily_stats(spark, table, "event_day")
    dated_df = batch_df.withColumn("event_day", truncate_to_date("ts"))
    merge_new_rows(dated_df, table, "event_id", "event_day", files_per_folder)
    after_df = (
        read_with_file_paths(spark, table, "event_day date")
        .groupBy("event_day")
        .agg(F.count("*").alias("rows_after"), data_files())
    )
    rows_added = F.col("rows_after") - F.col("rows_before")
    return _join_daily_stats(before_df, after_df, "event_day").select(
        "event_day",
        "rows_before",
        rows_added.alias("rows_added"),
        "rows_after",
        "data_files",
    )


def backfill_numbers(
    messages_df: DataFrame, table: str, files_per_folder: int = 1
) -> DataFrame:
    """Backfill a table that was loaded from ``messages_df`` with a 32-bit ``number`` column.

    Widens the column to 64 bits and restores values that silently overflowed to null. Returns the
    row count per ``arrival_day`` partition, with the column's null count and sum before and after.
    """

    def compute_daily_stats(suffix: str) -> DataFrame:
        by_day = read_parquet_or_empty(
            spark, table, "number bigint, arrival_day date"
        ).groupBy("arrival_day")
        return by_day.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("number")).alias(f"nulls_{suffix}"),
            F.sum(F.col("number").cast("decimal(38,0)")).alias(f"sum_{suffix}"),
        )

    spark = messages_df.sparkSession
    recover_pending_swap(spark, table)
    before_df = materialize(compute_daily_stats("before").drop("row_count"))
    overflow_df = parse_messages(messages_df, "number bigint").filter(
        ~fits_int32(F.col("number"))
    )
    widen_column(
        table, "arrival_day", "number", overflow_df, "message_id", files_per_folder
    )
    return _join_daily_stats(
        before_df, compute_daily_stats("after"), "arrival_day"
    ).select(
        "arrival_day",
        "row_count",
        "nulls_before",
        "nulls_after",
        "sum_before",
        "sum_after",
    )


def build_file_inventory(
    spark: SparkSession, roots: Sequence[str], listing_path: str
) -> DataFrame:
    """Write a listing of all files under ``roots`` and return the file costs for each root.

    The listing uses the ``file_listing`` schema, so jobs that read that table can also read it.
    """
    write_table(list_all_files(spark, roots), listing_path)
    costs_df = compute_dataset_costs(
        read_parquet_or_empty(spark, listing_path, FILE_LISTING.schema)
    )
    datasets_df = spark.createDataFrame(
        pa.table({"dataset": pa.array({*roots}, pa.string())})
    )
    return datasets_df.join(costs_df, "dataset", "left").fillna(0)


def compare_with_snapshot(events_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return snapshot and source row counts, and the latest snapshot timestamp, per event type."""
    is_snapshot = F.col("frozen")
    combined_df = snapshot_df.select(
        "event_type", "ts", F.lit(True).alias("frozen")
    ).union(events_df.select("event_type", "ts", F.lit(False)))
    return combined_df.groupBy("event_type").agg(
        F.count_if(is_snapshot).alias("snapshot_rows"),
        F.max(F.when(is_snapshot, F.col("ts"))).alias("snapshot_last_ts"),
        F.count_if(~is_snapshot).alias("source_rows"),
    )


def _snapshot_daily_stats(
    spark: SparkSession, table: str, day_column: str
) -> DataFrame:
    """Materialize daily row and file counts before the table is modified."""
    recover_pending_swap(spark, table)
    by_day = read_with_file_paths(spark, table, f"{day_column} date").groupBy(
        day_column
    )
    return materialize(
        by_day.agg(
            F.count("*").alias("rows_before"), data_files().alias("files_before")
        )
    )


def _join_daily_stats(
    before_df: DataFrame, after_df: DataFrame, day_column: str
) -> DataFrame:
    """Combine stats into one row per day, including the null day. Missing counts default to 0."""
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    agg_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.drop(day_column).columns
    )
    return combined_df.groupBy(day_column).agg(*agg_exprs)
