"""Streaming jobs that process all available data in a table and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To keep a job running on a
live directory, start it from :mod:`clickyard.streaming` with a trigger interval.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.times import timestamp_literal
from clickyard.sinks.layout import read_with_file_paths
from clickyard.sources.replay import build_backlog, replay
from clickyard.sources.tables import FEED_LINES, SHOP_EVENTS, read_parquet_or_empty
from clickyard.streaming import views
from clickyard.streaming.appends import (
    start_day_table,
    start_line_numbering,
    start_resend_filter,
)
from clickyard.streaming.ingest import (
    ingest_feed,
    read_events,
    read_quarantine,
    start_ingest,
)
from clickyard.streaming.trial import run_latency_benchmark
from clickyard.workspace import new_temp_path

RESTART_AT = datetime(2024, 1, 16)


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest feed lines as typed events, recording each one's elapsed time since job start."""
    output_dir = output_dir or new_temp_path(spark, "ingest")
    ingest_feed(spark, FEED_LINES.path(data_dir), output_dir).awaitTermination()
    return read_events(spark, output_dir).drop("ts", "run_no", "batch_no")


def stream_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Simulate a mid-feed ingest restart; return accepted and quarantined lines with their run."""
    output_dir = output_dir or new_temp_path(spark, "restart")
    table_path = f"{output_dir}/table"
    lines = FEED_LINES.read(spark, data_dir)
    start_query = partial(start_ingest, output_dir=table_path)
    replay(
        lines,
        "received_at",
        [timestamp_literal(restart_at)],
        f"{output_dir}/inbox",
        start_query,
    )
    events = read_events(spark, table_path).withColumn("accepted", F.lit(True))
    quarantined = read_quarantine(spark, table_path).withColumn(
        "accepted", F.lit(False)
    )
    return events.unionByName(quarantined, allowMissingColumns=True).select(
        "line_id", "accepted", "customer_id", "price", "run_no"
    )


def stream_latency_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark ingest processing durations in micro-batch and record-at-a-time modes."""
    return run_latency_benchmark(spark, FEED_LINES.path(data_dir))


def stream_resend_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate feed lines, regardless of how late a duplicate arrives."""
    output_dir = output_dir or new_temp_path(spark, "distinct-lines")
    start_resend_filter(
        FEED_LINES.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return read_parquet_or_empty(spark, output_dir, "line string, line_id bigint")


def stream_gapless_numbering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Assign consecutive row numbers to feed lines across micro-batches and a query restart."""
    output_dir = output_dir or new_temp_path(spark, "numbered-lines")
    backlog = build_backlog(
        spark, FEED_LINES.path(data_dir), FEED_LINES.schema, batches
    )
    start_line_numbering(
        backlog.stream_first_file(spark), output_dir
    ).awaitTermination()
    start_line_numbering(backlog.stream(spark), output_dir).awaitTermination()
    return read_parquet_or_empty(
        spark, output_dir, "line_id bigint, batch_no bigint, row_no bigint"
    )


def stream_day_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream events in micro-batches to a table partitioned by event day; return daily stats."""
    output_dir = output_dir or new_temp_path(spark, "streamed-days")
    backlog = build_backlog(
        spark, SHOP_EVENTS.path(data_dir), SHOP_EVENTS.schema, batches
    )
    start_day_table(backlog.stream(spark), output_dir).awaitTermination()
    schema = "event_id bigint, ts timestamp_ntz, event_day date, batch_no bigint"
    written = read_with_file_paths(spark, output_dir, schema)
    # Aggregate separately: multiple distinct counts would replicate every row once per count.
    daily_stats = written.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    file_stats = (
        written.select(F.col("event_day").alias("day"), "batch_no", "file")
        .distinct()
        .groupBy("day")
        .agg(
            F.count_distinct("batch_no").alias("batches"),
            F.count("*").alias("data_files"),
        )
    )
    return daily_stats.join(
        file_stats, F.col("event_day").eqNullSafe(F.col("day"))
    ).drop("day")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of valid and malformed feed lines."""
    return _refresh_and_read_view(views.FEED_HEALTH, spark, data_dir, output_dir)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-customer event counts and spend over deduplicated events."""
    return _refresh_and_read_view(views.CUSTOMER_TOTALS, spark, data_dir, output_dir)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain row counts and price sums by event hour and type, including all late events."""
    return _refresh_and_read_view(views.HOURLY_ACTIVITY, spark, data_dir, output_dir)


def stream_open_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's current cart contents from out-of-order events."""
    return _refresh_and_read_view(views.OPEN_CARTS, spark, data_dir, output_dir)


def stream_json_overflow_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of int32 overflows per producer."""
    return _refresh_and_read_view(views.JSON_OVERFLOWS, spark, data_dir, output_dir)


def _refresh_and_read_view(
    view: views.LiveView, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_temp_path(spark, "view")
    view.start(view.source.stream(spark, data_dir), output_dir).awaitTermination()
    return view.read(spark, output_dir)
