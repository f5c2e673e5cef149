"""Serialize typed events to the text feed format used for ingestion."""

from pyspark.sql import DataFrame

from clickyard.functions.lines import format_line, has_line_break
from clickyard.sinks.layout import write_table
from clickyard.sinks.swap import replacing_output


def write_text_feed(
    events_df: DataFrame, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write one UTF-8 line per event and return the written events with a ``line`` column.

    Events with a line break in any field would be read as several malformed lines. They are
    excluded from the feed and written as Parquet to ``quarantine_path``, if provided.
    """
    valid_df = events_df.filter(~has_line_break()).withColumn("line", format_line())
    with replacing_output(events_df.sparkSession, path) as write_path:
        valid_df.select("line").write.mode("append").text(write_path)
    if quarantine_path:
        write_table(events_df.filter(has_line_break()), quarantine_path)
    return valid_df
