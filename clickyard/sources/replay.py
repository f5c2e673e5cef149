"""Replay a stored table to a job in batches, for backfills and restart testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard import folders
from clickyard.functions.numbers import interval_index
from clickyard.sinks.layout import is_complete, write_split
from clickyard.sources.listing import list_data_files
from clickyard.sources.tables import get_max_batch_bytes, stream_files

_DELIVERY = "delivery"


@dataclass(frozen=True)
class Backlog:
    """Existing files that a stream processes in multiple micro-batches."""

    path: str
    schema: str
    files_per_batch: int
    first_file: str | None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, self.schema, files_per_batch=self.files_per_batch
        )

    def stream_first_file(self, spark: SparkSession) -> DataFrame:
        """Stream only the first file. Restarting the job on the full backlog processes the rest."""
        return stream_files(spark, self.first_file or self.path, self.schema)


def build_backlog(
    spark: SparkSession, path: str, schema: str, min_batches: int
) -> Backlog:
    """Build a backlog that reads a table in place, in at least ``min_batches`` bounded batches.

    Files are never split across batches, so a table with fewer files produces fewer batches.
    """
    agg_exprs = F.count("*"), F.zeroifnull(F.sum("size_bytes")), F.min("file_path")
    num_files, size_bytes, first_file = (
        list_data_files(spark, path).agg(*agg_exprs).first()
    )
    min_batches = max(min_batches, size_bytes // get_max_batch_bytes(spark))
    return Backlog(path, schema, max(1, num_files // min_batches), first_file)


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[Column]
) -> list[DataFrame]:
    """Split all rows into consecutive batches by ``column``.

    Each boundary is the inclusive start of a new batch. Nulls go in the first batch.
    """
    if not boundaries:
        return [df]
    value = F.col(column)
    return [
        df.filter(value.isNull() | (value < boundaries[0])),
        *(
            df.filter((value >= low) & (value < high))
            for low, high in pairwise(boundaries)
        ),
        df.filter(value >= boundaries[-1]),
    ]


def replay(
    df: DataFrame,
    column: str,
    boundaries: Sequence[Column],
    landing_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Deliver batches to ``landing_path`` one at a time, running a streaming job after each.

    Rows are batched as in :func:`split_at_boundaries`. Every run after the first restarts from the
    job's checkpoint. Delivered batches are not resent, so an interrupted replay is safe to rerun.
    """
    spark = df.sparkSession
    staging_path = f"{landing_path}/waiting"
    if not is_complete(spark, staging_path):
        labelled_df = df.withColumn(
            _DELIVERY, interval_index(F.col(column), boundaries)
        )
        write_split(labelled_df, staging_path, [_DELIVERY])
    for batch_index in range(len(boundaries) + 1):
        if folders.exists(spark, f"{staging_path}/{_DELIVERY}={batch_index}"):
            folders.move(
                spark,
                f"{staging_path}/{_DELIVERY}={batch_index}",
                f"{landing_path}/{_DELIVERY}-{batch_index}",
            )
        start_job(
            stream_files(spark, f"{landing_path}/{_DELIVERY}-*", df.schema)
        ).awaitTermination()
