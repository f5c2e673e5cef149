"""Global row numbering without shuffling all rows to a single partition.

``row_number`` over an unpartitioned window moves the whole dataset into one task. These operators
instead split the rows into disjoint range partitions of roughly equal size. Each range is numbered
independently, then offset by the row counts of the preceding ranges. Only one row per range is
collected or broadcast, regardless of data size.

Order is ascending with nulls first. Ranges are materialized before they are read twice, so results
are stable across reads and after executor loss.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.columns import typed_literal
from clickyard.operators.lookup import join_lookup
from clickyard.session import get_parallelism
from clickyard.workspace import materialize, scratch_space

RANGE_COL = "_range"

# The lower 33 bits of a monotonically increasing id hold the row index within its partition.
_IDS_PER_TASK = 1 << 33


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and add the partition id as ``RANGE_COL``.

    The source partition id breaks ties, so even a heavily skewed key is spread across partitions.
    Unlike a random salt, it is deterministic across task retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_parallelism(df.sparkSession), *keys, "_origin")
        .drop("_origin")
        .withColumn(RANGE_COL, F.spark_partition_id())
    )


def with_increasing_id(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add unique, non-consecutive ids that increase with ``order_by``. Cheaper than row numbers."""
    return materialize(
        _sort_and_assign_ids(df, order_by, output_column).drop(RANGE_COL)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Number all rows consecutively from ``start``, in one shuffle. Ties get adjacent numbers."""
    sorted_df = materialize(_sort_and_assign_ids(df, order_by, "_rising_id"))
    range_stats = (
        sorted_df.groupBy(RANGE_COL).agg(F.min("_rising_id"), F.count("*")).collect()
    )
    offsets = []
    for range_id, first_id, row_count in sorted(range_stats):
        offsets.append({RANGE_COL: range_id, "_shift": start - first_id})
        start += row_count
    schema = pa.schema({RANGE_COL: pa.int32(), "_shift": pa.int64()})
    offsets_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
    return (
        sorted_df.join(F.broadcast(offsets_df), RANGE_COL, "left")
        .withColumn(output_column, F.col("_rising_id") + F.col("_shift"))
        .drop(RANGE_COL, "_rising_id", "_shift")
    )


def with_row_index_by_key(
    materialized_df: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Add a zero-based row index per key, in the existing row order, without shuffling the rows.

    The input is read twice and must have the same partitioning and row order both times.
    """
    with_partition_id_df = materialized_df.withColumn("_task", F.spark_partition_id())
    counts_df = with_partition_id_df.groupBy(key, "_task").agg(
        F.count("*").alias("_size")
    )
    # These windows process only one row per (key, partition) pair.
    key_running_count = F.sum("_size").over(Window.partitionBy(key).orderBy("_task"))
    partition_running_count = F.sum("_size").over(
        Window.partitionBy("_task").orderBy(key)
    )
    offsets_df = counts_df.select(
        key, "_task", (key_running_count - partition_running_count).alias("_shift")
    )

    indexed_df = (
        with_partition_id_df.withColumn(output_column, F.monotonically_increasing_id())
        .sortWithinPartitions(key, output_column)
        .withColumn(output_column, F.monotonically_increasing_id() % _IDS_PER_TASK)
    )
    joined_df = join_lookup(indexed_df, offsets_df, [key, "_task"])
    return joined_df.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop("_task", "_shift")


def compute_range_bounds(df: DataFrame, key: str, num_ranges: int) -> list[Column]:
    """Split ``key`` into ``num_ranges`` equal-count ranges and return all lower bounds but the first.

    The bounds are exact, returned as literals, and computed by ranking only the key column.
    """
    with scratch_space(df.sparkSession):
        ranked_df = with_row_number(df.select(key), [key], "_place", start=0)
        row_count = ranked_df.count()
        bound_ranks = [
            (range_id * row_count + num_ranges - 1) // num_ranges
            for range_id in range(1, num_ranges)
        ]
        bounds_df = ranked_df.filter(F.col("_place").isin(bound_ranks))
        bounds_by_rank = dict(
            bounds_df.select("_place", F.col(key).cast("string")).collect()
        )
    return [
        typed_literal(df, key, bounds_by_rank[rank])
        for rank in bound_ranks
        if rank < row_count
    ]


def _sort_and_assign_ids(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    sorted_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_column, F.monotonically_increasing_id())
