"""Readers that map line-delimited text files to the ``feed_lines`` schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyard.functions.paths import basename
from clickyard.functions.times import EPOCH, add_millis
from clickyard.sources.tables import stream_files

# Provenance columns. Line numbers start at 1 in each file.
ORIGIN_SCHEMA = "file_path string, file_name string, line_no bigint"


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, assigning each an ID that is unique within this read."""
    lines = _with_split_metadata(spark.read.text(path))
    return lines.select(*_feed_columns(F.monotonically_increasing_id()))


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files. Pass each micro-batch through ``with_line_provenance``."""
    return _with_split_metadata(
        stream_files(spark, path, "value string", "text", files_per_batch)
    )


def with_line_provenance(batch_df: DataFrame) -> DataFrame:
    """Return feed lines with provenance. ``line_id`` is the line number, unique per connection.

    Lines are numbered without shuffling them, even when many tasks read one file. The first pass
    counts the lines in each input split; the resulting offsets, one row per split, are broadcast to
    the second pass. A batch's splits are fixed, so both passes see each line at the same position.
    """
    indexed_df = batch_df.withColumn("_rising_id", F.monotonically_increasing_id())
    split_stats = indexed_df.groupBy("file_uri", "split_start").agg(
        F.count("*").alias("lines"), F.max("_rising_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    # Escape plus signs, which URL decoding would otherwise turn into spaces.
    path = F.url_decode(F.replace("file_uri", F.lit("+"), F.lit("%2B")))
    offsets = split_stats.select(
        "file_uri",
        "split_start",
        path.alias("file_path"),
        basename(path).alias("file_name"),
        (last_line_no - F.col("last_id")).alias("_shift"),
    )
    line_no = F.col("_rising_id") + F.col("_shift")
    return indexed_df.join(
        F.broadcast(offsets), ["file_uri", "split_start"], "left"
    ).select(
        *_feed_columns(line_no), "file_path", "file_name", line_no.alias("line_no")
    )


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.unix_millis("_metadata.file_modification_time").alias("written_ms"),
    )


def _feed_columns(line_id: Column) -> list[Column]:
    """Build the feed columns, treating each file as a connection and its mtime as arrival time."""
    return [
        line_id.alias("line_id"),
        F.xxhash64("file_uri").alias("connection_id"),
        add_millis(EPOCH, F.col("written_ms")).alias("received_at"),
        F.col("line"),
    ]
