"""Sharding by jump consistent hashing (Lamping and Veach, 2014), with an order within each shard.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to m shards moves a fraction 1 - n/m of the rows, all to new shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickyard.columns import named
from clickyard.llm.groups import unique_column_name
from clickyard.session import get_parallelism
from clickyard.sinks.swap import replacing_output

# The multiplier of the published algorithm's random number generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)
_BUCKETS_PER_TASK = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorised, with about ``ln(num_shards)`` jumps each."""
    states = keys.astype(np.uint64)
    active_indices = np.arange(len(keys))
    shard_ids = np.zeros(len(keys), np.int32)
    while len(active_indices):
        states = states * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Map a key of any type to a shard from 0 to ``num_shards - 1``. Nulls map to a fixed shard.

    Integer keys go to the jump hash unchanged, so their shards match other implementations.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integer = isinstance(df.select(named(key)).schema[0].dataType, IntegralType)
    return jump_hash_udf(
        named(key).cast("bigint") if is_integer else F.xxhash64(named(key))
    )


def with_shards(
    df: DataFrame,
    num_shards: int,
    key: str | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a gapless, zero-based, shuffled index in the shard.

    Rows are sharded by ``key``, which defaults to the id, so equal keys are co-located. Slots are
    ordered by a seeded hash of the id and do not depend on the cluster. To avoid processing a whole
    shard or key in one task, each shard is bucketed by that hash, and a bucket's slots are offset
    by the row count of the preceding buckets.

    All rows are kept; rows with duplicate or null ids get adjacent slots. Existing ``shard`` and
    ``slot`` columns are replaced. The key and the id are evaluated twice and must be deterministic.
    """
    shard_column, bucket_column, rank_column, offset_column = (
        unique_column_name(df, name) for name in ("_shard", "_lane", "_rank", "_first")
    )
    sharded = df.withColumn(
        shard_column, compute_shard_id(df, key or id_column, num_shards)
    )
    num_buckets = math.ceil(
        _BUCKETS_PER_TASK * get_parallelism(df.sparkSession) / num_shards
    )
    sharded = sharded.withColumn(rank_column, F.xxhash64(F.lit(seed), named(id_column)))
    sharded = sharded.withColumn(
        bucket_column, F.shiftright(F.shiftright(rank_column, 32) * num_buckets, 32)
    )

    shard_window = Window.partitionBy(shard_column).orderBy(bucket_column)
    bucket_offsets = (
        sharded.groupBy(shard_column, bucket_column)
        .count()
        .select(
            shard_column,
            bucket_column,
            (F.sum("count").over(shard_window) - F.col("count")).alias(offset_column),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(shard_column, bucket_column).orderBy(rank_column)
    )
    return (
        sharded.withColumn(rank_column, rank_in_bucket)
        .join(bucket_offsets, [shard_column, bucket_column], "left")
        .withColumns(
            {
                "shard": F.col(shard_column),
                "slot": F.col(offset_column) + F.col(rank_column) - 1,
            }
        )
        .drop(shard_column, bucket_column, rank_column, offset_column)
    )


def get_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when shards are added, with their new ``shard``."""
    return df.withColumn("shard", compute_shard_id(df, key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``with_shards`` to ``shard=N/part=M``, one slot-ordered file per part."""
    part_column = unique_column_name(sharded, "part")
    with_parts = sharded.withColumn(part_column, F.floor(F.col("slot") / rows_per_file))
    sorted_rows = with_parts.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    with replacing_output(sharded.sparkSession, path) as staging_path:
        sorted_rows.write.partitionBy("shard", part_column).parquet(staging_path)
