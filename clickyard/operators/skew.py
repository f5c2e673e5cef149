"""Data skew analysis for evaluating a key before a shuffle or a write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.functions.numbers import NUM_BUCKETS, bucket_index, shift_left
from clickyard.functions.paths import estimate_name_node_gb
from clickyard.workspace import materialize

_HASH_BUCKETS = 4096
_SKETCH_LG_K = 15
_SKETCH_MERGERS = 1024
_LEVELS_PER_PASS = 8
_MAX_BIGINT = 2**63 - 1


def profile_bucket_distribution(
    df: DataFrame, numeric_key: Column, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return each bucket's row count, row share, distinct key count and most frequent key.

    Rows with a null ``numeric_key`` form a null bucket.
    """
    key_counts = _count_rows_per_key(df, numeric_key)
    most_frequent = F.min(
        F.when(F.isnotnull("key"), F.struct((-F.col("rows")).alias("lead"), "key"))
    )
    return key_counts.groupBy(bucket_index("key", num_buckets).alias("bucket_no")).agg(
        F.sum("rows").alias("row_count"),
        F.try_divide(F.sum("rows"), F.lit(df.count())).alias("row_share"),
        F.count("key").alias("keys"),
        most_frequent["key"].alias("top_key"),
        (-most_frequent["lead"]).alias("top_rows"),
    )


def split_oversized_buckets(
    df: DataFrame,
    numeric_key: Column,
    num_buckets: int = NUM_BUCKETS,
    num_parts: int = 100,
) -> DataFrame:
    """Split buckets until each has at most ``1 / num_parts`` of the rows, or a single key.

    A bucket is split by doubling its modulus. Fewer than ``num_parts`` buckets per modulus can be
    oversized, so the list of splits stays small for any input. It is computed from per-key counts,
    several levels per pass, and then used to assign each key to its final bucket.
    """
    key_counts = materialize(_count_rows_per_key(df, numeric_key)).filter(
        F.isnotnull("key")
    )
    max_rows = (key_counts.agg(F.sum("rows")).first()[0] or 0) // num_parts
    moduli = [
        num_buckets << level
        for level in range(63)
        if num_buckets << (level + 1) <= _MAX_BIGINT
    ]

    splits: dict[int, list[int]] = {}
    pending = key_counts
    for start in range(0, len(moduli), _LEVELS_PER_PASS):
        pass_moduli = moduli[start : start + _LEVELS_PER_PASS]
        for modulus, remainder in _find_oversized_buckets(
            pending, pass_moduli, max_rows
        ).collect():
            splits.setdefault(modulus, []).append(remainder)
        if pass_moduli[-1] not in splits:
            break
        pending = key_counts.filter(
            F.pmod("key", F.lit(pass_moduli[-1])).isin(splits[pass_moduli[-1]])
        )

    # The parent of an oversized bucket is also oversized, so a key's split levels are consecutive.
    split_flags = F.array(
        *(F.pmod("key", F.lit(m)).isin(remainders) for m, remainders in splits.items())
    )
    depth = F.size(F.array_remove(split_flags.cast("array<boolean>"), False))
    return (
        key_counts.withColumn("modulus", shift_left(num_buckets, depth))
        .groupBy("modulus", F.pmod("key", "modulus").alias("remainder"))
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("keys"))
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], num_parts: int = 100
) -> DataFrame:
    """Find and count each column's values that occur in at least ``1 / num_parts`` of the rows.

    To avoid shuffling every rare value, a first pass counts a fixed number of hash buckets. A hot
    value always falls in a hot bucket, so the second pass counts only the values in those few
    buckets. No hot value is missed, and the counts are exact.
    """
    total_rows = df.count()
    pairs = F.array(
        *(
            F.struct(
                F.lit(index).alias("place"),
                F.col(name).cast("string").alias("key_value"),
            )
            for index, name in enumerate(columns)
        )
    )
    values = df.select(F.inline(pairs)).filter(F.isnotnull("key_value"))
    bucket = F.col("place") * _HASH_BUCKETS + F.pmod(
        F.xxhash64("key_value"), F.lit(_HASH_BUCKETS)
    )
    is_hot = F.col("count") * num_parts >= total_rows
    hot_buckets = [
        row[0] for row in values.groupBy(bucket).count().filter(is_hot).collect()
    ]
    value_counts = (
        values.filter(bucket.isin(hot_buckets)).groupBy("place", "key_value").count()
    )
    return value_counts.filter(is_hot).select(
        F.get(F.lit(list(columns)), "place").alias("key_column"),
        "key_value",
        F.col("count").alias("est_rows"),
    )


def forecast_partition_keys(
    df: DataFrame, candidates: Mapping[str, Sequence[Column]], num_tasks: int = 100
) -> DataFrame:
    """Estimate partitions and files per candidate key if every task writes to every partition.

    One scan builds a HyperLogLog sketch per candidate, with a standard error below one percent.
    Sketches are merged in two stages, as those from a million tasks would overload one reducer.
    """

    def build_sketch(key_cols: Sequence[Column]) -> Column:
        key_hash = F.xxhash64(*key_cols, *(column.isNull() for column in key_cols))
        return F.hll_sketch_agg(key_hash, _SKETCH_LG_K)

    merge_group = F.spark_partition_id() % _SKETCH_MERGERS
    sketches = (
        df.withColumn("_merger", merge_group)
        .groupBy("_merger")
        .agg(
            F.count("*").alias("row_count"),
            *(
                build_sketch(key_cols).alias(name)
                for name, key_cols in candidates.items()
            ),
        )
    )
    estimates = sketches.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in candidates
        ),
    )
    max_files = F.least("row_count", F.col("est_folders") * num_tasks)
    return estimates.unpivot(
        "row_count", list(candidates), "candidate", "est_folders"
    ).select(
        "candidate",
        "row_count",
        "est_folders",
        max_files.alias("worst_files"),
        estimate_name_node_gb(max_files).alias("worst_memory_gb"),
    )


def _count_rows_per_key(df: DataFrame, numeric_key: Column) -> DataFrame:
    return df.groupBy(numeric_key.alias("key")).agg(F.count("*").alias("rows"))


def _find_oversized_buckets(
    key_counts: DataFrame, moduli: Sequence[int], max_rows: int
) -> DataFrame:
    """Return the buckets for each modulus that exceed ``max_rows`` and have more than one key."""
    finest_buckets = key_counts.groupBy(
        F.pmod("key", F.lit(moduli[-1])).alias("cell")
    ).agg(F.sum("rows").alias("rows"), F.count("*").alias("keys"))
    return (
        finest_buckets.withColumn("modulus", F.explode(F.lit(list(moduli))))
        .groupBy("modulus", F.pmod("cell", "modulus").alias("remainder"))
        .agg(((F.sum("rows") > max_rows) & (F.sum("keys") > 1)).alias("overfull"))
        .filter("overfull")
        .drop("overfull")
    )
