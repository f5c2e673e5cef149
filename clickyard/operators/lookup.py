"""Hot key detection and skew-aware lookup joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from clickyard.columns import named
from clickyard.session import get_parallelism
from clickyard.workspace import materialize

BROADCAST_BYTES = 32 << 20

_HOT_KEYS_PER_TASK = 4
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into hot-key rows and the rest. A hot key has over 25% of the mean rows per task."""
    return _split_by_keys(rows, _find_hot_keys(rows, keys), keys)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_threshold_bytes: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key. The join is null-safe.

    The lookup table's size is estimated first. A small table is broadcast, so ``rows`` is not
    shuffled. Otherwise hot keys use a broadcast join and all other keys use a sort-merge join.

    ``lookup_df`` is read more than once, so it is materialized unless it is already ``stored``.
    """
    lookup_df = lookup_df if stored else materialize(lookup_df)
    if _estimate_size_in_bytes(lookup_df) <= (
        BROADCAST_BYTES
        if broadcast_threshold_bytes is None
        else broadcast_threshold_bytes
    ):
        return _null_safe_join(rows, F.broadcast(lookup_df), keys, "left")

    hot_keys_df = _find_hot_keys(rows, keys)
    hot_df, non_hot_df = _split_by_keys(rows, hot_keys_df, keys)
    hot_lookup_df, _ = _split_by_keys(lookup_df, hot_keys_df, keys)
    return _null_safe_join(
        hot_df, F.broadcast(hot_lookup_df), keys, "left"
    ).unionByName(_null_safe_join(non_hot_df, lookup_df.hint("merge"), keys, "left"))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with over 25% of the mean rows per task. There are fewer than four per task."""
    hot_key_threshold = rows.count() // (
        _HOT_KEYS_PER_TASK * get_parallelism(rows.sparkSession)
    )
    flagged_keys_df = rows.groupBy(*keys).agg(
        (F.count("*") > hot_key_threshold).alias("_hot")
    )
    return materialize(flagged_keys_df.filter("_hot").drop("_hot"))


def _split_by_keys(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hot = F.broadcast(hot)
    return _null_safe_join(rows, hot, keys, "left_semi"), _null_safe_join(
        rows, hot, keys, "left_anti"
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate uncompressed size: row headers, eight bytes per column and variable-width values."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.zeroifnull(F.octet_length(named(field.name).cast("string")))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
