"""Append-only streaming jobs: line deduplication, line numbering and event partitioning by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard import folders
from clickyard.functions.times import truncate_to_date
from clickyard.operators.ordering import with_row_number
from clickyard.sinks.layout import write_aligned, write_table
from clickyard.sources.tables import read_parquet_or_empty
from clickyard.streaming.dedup import deduplicate_stream
from clickyard.streaming.runner import BATCH_NO, append_batch, start_job
from clickyard.workspace import scratch_space

_LAST_NUMBER = "_last_row_no"


def start_resend_filter(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by ``line``, appending the first occurrence seen along with its ``line_id``.

    The state store holds a 32-byte SHA-256 digest per distinct line, regardless of line length.
    """
    hashed_df = lines.dropna(subset="line").select(
        "line", "line_id", F.unhex(F.sha2("line", 256)).alias("digest")
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_batch(batch_df.drop("digest"), batch_no, output_dir)

    return start_job(
        deduplicate_stream(hashed_df, "digest"), output_dir, write_batch, every=every
    )


def start_line_numbering(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append all lines with a ``row_no`` that is consecutive across micro-batches.

    Rows are numbered in arrival order, continuing from the previous batch's highest number. Earlier
    attempts of the current batch are ignored, so a retry assigns the same numbers.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        offset = _read_last_row_number(spark, output_dir, batch_no - 1)

        def write_with_marker(
            numbered_df: DataFrame, path: str, keys: Sequence[str]
        ) -> None:
            write_table(numbered_df, path, keys)
            last_row_no = (
                offset + read_parquet_or_empty(spark, path, "row_no bigint").count()
            )
            folders.create_marker_file(spark, f"{path}/{_LAST_NUMBER}/{last_row_no}")

        with scratch_space(spark):
            numbered_df = with_row_number(
                batch_df, ["received_at", "line_id"], start=offset + 1
            )
            append_batch(numbered_df, batch_no, output_dir, write=write_with_marker)

    return start_job(lines, output_dir, write_batch, every=every)


def start_day_table(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append rows partitioned by ``event_day``, one file per day and batch. Late data is kept."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_batch(batch_df, batch_no, output_dir, "event_day", write_aligned)

    return start_job(
        events.withColumn("event_day", truncate_to_date("ts")),
        output_dir,
        write_batch,
        every=every,
    )


def _read_last_row_number(spark: SparkSession, table_path: str, batch_no: int) -> int:
    """Read the highest ``row_no`` as of this batch from its marker file, without scanning rows."""
    if batch_no < 0:
        return 0
    (last_row_no,) = folders.list_names(
        spark, f"{table_path}/{BATCH_NO}={batch_no}/{_LAST_NUMBER}"
    )
    return int(last_row_no)
