"""Checking that stored files are sorted by id, without shuffling their rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.session import register_module_by_value

_SUMMARY_COLUMNS = (
    "first_id",
    "last_id",
    "row_count",
    "min_id",
    "max_id",
    "steps_back",
)

register_module_by_value(__name__)


def audit_sort_order(parquet_df: DataFrame, key: str) -> DataFrame:
    """Return the row count, min and max id, and ``out_of_order`` per folder of a Parquet scan.

    ``out_of_order`` counts rows stored directly after a larger id in the same file. Each task
    summarizes the contiguous runs of rows it reads, and only run endpoints are compared across tasks.
    """
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    indexed_df = parquet_df.select(
        key, file_hash.alias("file"), row_index.alias("place"), "id"
    )
    schema = (
        indexed_df.drop("id")
        .withColumns(dict.fromkeys(_SUMMARY_COLUMNS, F.col("place")))
        .schema
    )
    previous_id = F.lag("last_id").over(Window.partitionBy("file").orderBy("place"))
    return (
        indexed_df.mapInArrow(_summarize_contiguous_runs, schema)
        .withColumn("starts_lower", F.col("first_id") < previous_id)
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            (F.sum("steps_back") + F.count_if("starts_lower")).alias("out_of_order"),
        )
    )


def _summarize_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one summary row per run of consecutive rows from the same file."""
    for batch in batches:
        file_hashes, row_indices, ids = (
            batch[name].to_numpy() for name in ("file", "place", "id")
        )
        continues_run = np.append(
            False, (file_hashes[1:] == file_hashes[:-1]) & (np.diff(row_indices) == 1)
        )
        starts = np.flatnonzero(~continues_run)
        ends = np.append(starts[1:], len(ids))
        summary = (
            ids[starts],
            ids[ends - 1],
            ends - starts,
            np.minimum.reduceat(ids, starts),
            np.maximum.reduceat(ids, starts),
            np.add.reduceat(
                continues_run & (ids < np.roll(ids, 1)), starts, dtype=np.int64
            ),
        )
        first_rows = batch.drop_columns("id").take(starts)
        yield pa.record_batch(
            [*first_rows.columns, *summary],
            [*first_rows.column_names, *_SUMMARY_COLUMNS],
        )
