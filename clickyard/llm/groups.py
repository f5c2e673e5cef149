"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.session import get_parallelism

GROUP_SIZE = "group_size"

_SPLITS_PER_TASK = 4
_SMALL_GROUP_SIZE = 256


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their group's attributes, salting skewed keys.

    ``groups_df`` must be materialized, with one row per key and its row count in ``GROUP_SIZE``.
    Groups larger than a quarter of the average rows per task are spread across tasks by hashing
    ``spread_by``. Only these skewed keys are broadcast, and there are fewer than four per task.
    """
    total_rows, max_group_size = (
        groups_df.agg(F.sum(GROUP_SIZE), F.max(GROUP_SIZE)).fillna(0).first()
    )
    skew_threshold = max(
        total_rows // (_SPLITS_PER_TASK * get_parallelism(df.sparkSession)),
        _SMALL_GROUP_SIZE,
    )
    if max_group_size <= skew_threshold:
        return df.join(groups_df, key, how)
    n_salts = F.ceil(F.col(GROUP_SIZE) / skew_threshold).cast("int")
    skewed_keys_df = groups_df.filter(F.col(GROUP_SIZE) > skew_threshold).select(
        key, n_salts.alias("_salts")
    )
    salted_df = (
        df.join(F.broadcast(skewed_keys_df), key, "left")
        .withColumn("_salt", F.zeroifnull(F.pmod(F.hash(spread_by), F.col("_salts"))))
        .drop("_salts")
    )
    salted_groups_df = groups_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_groups_df, [key, "_salt"], how).drop("_salt")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
