"""Streaming ingestion of feed lines into an event table and a quarantine table."""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard import folders
from clickyard.columns import parse_schema
from clickyard.operators.feed import EVENT_SCHEMA, REJECTED_SCHEMA, parse_lines
from clickyard.sinks.layout import write_split
from clickyard.sinks.quarantine import (
    OUTPUT_COL,
    accepted_path,
    quarantine_path,
    route_feed,
)
from clickyard.sources.tables import FEED_LINES, read_parquet_or_empty, stream_files
from clickyard.sources.text_feed import ORIGIN_SCHEMA, with_line_provenance, stream_text
from clickyard.streaming.runner import BATCH_NO, append_batch, start_job, start_writer

_TIMED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, processing_duration double"
_EVENT_TABLE_SCHEMA = f"{_TIMED_EVENT_SCHEMA}, run_no int, {BATCH_NO} bigint"
_QUARANTINE_SCHEMA = f"{REJECTED_SCHEMA}, run_no int, {BATCH_NO} bigint"


def ingest_feed(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    text: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
    show_rows: int = 0,
) -> StreamingQuery:
    """Start ingesting ``source_path``: Parquet with the ``feed_lines`` schema, or plain text.

    If ``show_rows`` is set, also print up to that many events per batch, untruncated.
    """

    def show_batch(batch_no: int) -> None:
        batch_path = f"{accepted_path(output_dir)}/{BATCH_NO}={batch_no}"
        read_parquet_or_empty(spark, batch_path, _TIMED_EVENT_SCHEMA).show(
            show_rows, truncate=False
        )

    if text:
        lines = stream_text(spark, source_path, files_per_batch)
    else:
        lines = stream_files(
            spark, source_path, FEED_LINES.schema, files_per_batch=files_per_batch
        )
    return start_ingest(
        lines, output_dir, every, text, show_batch if show_rows else None
    )


def start_ingest(
    lines: DataFrame,
    output_dir: str,
    every: str | None = None,
    text: bool = False,
    on_stored: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write each line of a stream exactly once: as an event, or to quarantine with a reason.

    ``processing_duration`` is the milliseconds from the start of this run until the line was
    parsed. It grows with uptime and is not a latency. ``run_no`` increments on each job start. With
    ``text``, lines must come from ``stream_text``, and both outputs include the source file and
    line number. ``on_stored`` is called with the batch number once the batch is visible to readers.
    """
    started_ms = time.time_ns() // 1_000_000
    run_no = _register_run(lines.sparkSession, output_dir)
    audit_cols = {
        "processing_duration": _millis_since(started_ms),
        "run_no": F.lit(run_no),
    }
    provenance_cols = parse_schema(ORIGIN_SCHEMA).names if text else []

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        parsed_df = parse_lines(with_line_provenance(batch_df) if text else batch_df)
        routed_df = route_feed(parsed_df, in_both=provenance_cols).withColumns(
            audit_cols
        )
        append_batch(routed_df, batch_no, output_dir, OUTPUT_COL, write_split)
        if on_stored:
            on_stored(batch_no)

    return start_job(lines, output_dir, write_batch, "update", every)


def start_record_ingest(
    lines: DataFrame,
    job_dir: str,
    process_row: Callable[[Row], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_row`` on the executor for each parsed line, without waiting for its batch.

    The ``output`` column distinguishes events from rejected lines. Delivery is at-least-once: lines
    may be redelivered after a failure. ``job_dir`` holds only the job's checkpoint.
    """
    writer = (
        route_feed(parse_lines(lines))
        .writeStream.outputMode("update")
        .foreach(process_row)
    )
    return start_writer(lines.sparkSession, writer, job_dir, every)


def read_events(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, accepted_path(output_dir), _EVENT_TABLE_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, quarantine_path(output_dir), _QUARANTINE_SCHEMA)


def trace_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each ingested text line's file, line number, and event fields or rejection reason."""
    fields = "raw_ts string, customer_id string, event_type string, product_id string, price double"
    events = read_parquet_or_empty(
        spark, accepted_path(output_dir), f"{ORIGIN_SCHEMA}, {fields}"
    )
    rejected_schema = f"{ORIGIN_SCHEMA}, reason string, line string"
    rejected_df = read_parquet_or_empty(
        spark, quarantine_path(output_dir), rejected_schema
    )
    return events.unionByName(rejected_df.withColumnRenamed("line", "bad_line"), True)


def _millis_since(started_ms: int) -> Column:
    """Return elapsed milliseconds, reading the executor's clock for every row.

    ``current_timestamp`` is unsuitable because it is constant within a micro-batch.
    """
    now_ms = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "bigint"
    )
    # Clamp to zero, since an executor's clock may lag behind the driver's.
    return F.greatest(now_ms - started_ms, F.lit(0)).cast("double")


def _register_run(spark: SparkSession, output_dir: str) -> int:
    runs_dir = f"{output_dir}/_runs"
    previous_runs = [
        int(name) for name in folders.list_names(spark, runs_dir) if name.isdigit()
    ]
    run_no = max(previous_runs, default=0) + 1
    folders.create_marker_file(spark, f"{runs_dir}/{run_no}")
    return run_no
