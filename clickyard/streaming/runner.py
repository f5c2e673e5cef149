"""Helpers for starting streaming jobs, and an idempotent append sink.

Each job checkpoints to ``_progress`` inside its output directory, so the checkpoint and data cannot
be separated by accident. Starting a job on an existing output directory resumes it. After a failure
Spark replays the incomplete batch with the same number and rows, and the sink commits only the
output that the failed attempt had not yet committed.
"""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickyard import folders
from clickyard.session import session_settings
from clickyard.sinks.layout import write_table

BATCH_NO = "batch_no"

# Events can arrive weeks out of order, so no job has a watermark and state is never evicted.
# RocksDB keeps the state on disk, and changelog checkpointing saves only each batch's changes.
# Explicit session settings override these defaults.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def get_checkpoint_path(spark: SparkSession, output_dir: str) -> str:
    """Return the job's checkpoint path. Raise if ``output_dir`` has data but no checkpoint.

    Without a checkpoint, batch numbers would restart at 0 and new batches would be mistaken for
    ones already committed.
    """
    checkpoint_path = f"{output_dir}/_progress"
    if not folders.exists(spark, checkpoint_path):
        names = folders.list_names(spark, output_dir)
        if not all(name.startswith(("_", ".")) for name in names):
            raise FileExistsError(
                f"{output_dir} holds data, but no progress to resume from"
            )
    return checkpoint_path


def start_job(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that writes through ``foreachBatch``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start_writer(stream.sparkSession, writer, output_dir, every)


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with any sink, using UTC as the session time zone.

    By default the query processes all available input and stops. If ``every`` is set to a trigger
    interval such as ``"5 seconds"``, it polls for new input until stopped.
    """
    checkpoint_path = get_checkpoint_path(spark, output_dir)
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The query copies the session settings at startup, so they can be restored afterwards.
    with session_settings(spark, {**settings, "spark.sql.session.timeZone": "UTC"}):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def append_batch(
    batch_df: DataFrame,
    batch_no: int,
    table_path: str,
    key: str | None = None,
    write: Callable[[DataFrame, str, Sequence[str]], None] = write_table,
) -> None:
    """Append a batch as a ``batch_no=N`` directory, nested in each ``key`` partition if given.

    The batch is first written to a hidden staging directory. Committed directories are complete and
    immutable, so a downstream stream can read the table without seeing duplicates.
    """
    spark = batch_df.sparkSession

    def commit_partition(partition: str) -> None:
        target_path = posixpath.join(table_path, partition, f"{BATCH_NO}={batch_no}")
        if not folders.exists(spark, target_path):
            folders.move(spark, f"{staging}/{partition}", target_path)

    with folders.temporary_folder(spark, table_path, "_batch") as staging:
        # Fully evaluate the batch even if it is already committed, so that Spark saves its state.
        write(batch_df, staging, [key] if key else [])
        folders.run_in_parallel(
            folders.list_partitions(spark, staging) if key else [""], commit_partition
        )
