"""A fixed-rate synthetic feed for exercising the ingestion job."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard.functions.lines import format_line
from clickyard.sources.synthetic import EVENTS_PER_TASK, generate_random_events
from clickyard.streaming.runner import get_checkpoint_path


def start_generator(
    spark: SparkSession,
    path: str,
    count: int = 1,
    every: str = "5 seconds",
    **event_options
) -> StreamingQuery:
    """Append ``count`` lines per trigger interval to the text feed at ``path``, until stopped.

    ``event_options`` sets the time range, maximum price and seed of :func:`generate_random_events`.
    A restart resumes at the next event, so the output is always a prefix of the batch feed
    generated with the same seed.
    """
    rate_options = {
        "rowsPerBatch": count,
        "numPartitions": count // EVENTS_PER_TASK + 1,
    }
    rate_df = spark.readStream.format("rate-micro-batch").options(**rate_options).load()
    events = generate_random_events(
        rate_df.select(F.col("value").alias("event_no")), **event_options
    )
    return (
        events.select(format_line())
        .writeStream.format("text")
        .option("checkpointLocation", get_checkpoint_path(spark, path))
        .trigger(processingTime=every)
        .start(path)
    )
