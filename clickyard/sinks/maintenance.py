"""Maintenance operations on a partitioned table: compaction, merge, append and column widening.

Each operation rewrites only the affected partitions, verifies them before they replace existing
data, can be rerun after an interruption, and is idempotent.
"""

from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickyard import folders
from clickyard.columns import typed_literal, named
from clickyard.functions.paths import dirname
from clickyard.operators.copies import deduplicate_by_id
from clickyard.operators.ordering import with_row_number
from clickyard.sinks.layout import write_aligned, write_table
from clickyard.sinks.swap import recover_pending_swap, replacing_folders
from clickyard.sources.listing import list_data_files
from clickyard.sources.tables import create_empty_df, read_parquet_or_empty
from clickyard.workspace import materialize, scratch_space

_LOAD_KEY = "from_row_no"


def compact_table(
    spark: SparkSession, table: str, key: str, files_per_folder: int = 1
) -> int:
    """Compact partitions with more than ``files_per_folder`` files; return the number rewritten."""
    recover_pending_swap(spark, table)
    paths_to_compact = _collect_partition_paths(
        _list_partitions(spark, table, key).filter(F.col("count") > files_per_folder)
    )
    if paths_to_compact:
        _rewrite_partitions(
            _read_partitions(spark, table, paths_to_compact, _string_field(key)),
            table,
            key,
            files_per_folder,
        )
    return len(paths_to_compact)


def merge_new_rows(
    delivery: DataFrame, table: str, id_column: str, key: str, files_per_folder: int = 1
) -> int:
    """Insert one row per new ID in ``delivery`` and return the number of partitions changed.

    Rows with the same ID must be exact duplicates. Each ID then belongs to a single partition, so
    partitions absent from ``delivery`` are not read. ``delivery`` must contain all columns of the
    table's last partition. Columns found only in other partitions are kept, and null in new rows.
    """
    spark = delivery.sparkSession
    recover_pending_swap(spark, table)
    _validate_columns(delivery, table, key)
    key_field = delivery.schema[key]
    partitions_df = _list_partitions(spark, table, key).withColumn(
        key, named(key).cast(key_field.dataType)
    )

    def read_matching_partitions(rows: DataFrame) -> DataFrame:
        paths = _collect_partition_paths(partitions_df, rows.select(named(key)))
        return (
            _read_partitions(spark, table, paths, key_field)
            if paths
            else create_empty_df(spark, rows.schema)
        )

    with scratch_space(spark):
        new_df = materialize(
            _get_new_records(delivery, read_matching_partitions(delivery), id_column)
        )
        if num_changed := new_df.select(named(key)).distinct().count():
            merged_df = read_matching_partitions(new_df).unionByName(
                new_df, allowMissingColumns=True
            )
            _rewrite_partitions(
                merged_df, table, key, files_per_folder, may_add_folders=True
            )
    return num_changed


def widen_column(
    table: str,
    key: str,
    column: str,
    backfill_df: DataFrame,
    id_column: str,
    files_per_folder: int = 1,
) -> int:
    """Widen ``column`` to its type in ``backfill_df`` and backfill its nulls by ID.

    ``backfill_df`` must have at most one row per ID. All rows, other columns and non-null values
    are preserved. Only partitions with the narrower type or a value to backfill are rewritten.
    Returns the number of partitions rewritten.
    """
    spark = backfill_df.sparkSession
    recover_pending_swap(spark, table)
    partitions_df = _list_partitions(spark, table, key)
    if not (paths := _collect_partition_paths(partitions_df)):
        return 0
    value = named(column)
    target_type = backfill_df.schema[column].dataType
    paths_to_rewrite = {
        path
        for group_paths, schema in _group_paths_by_schema(spark, paths)
        if column in schema.names and schema[column].dataType != target_type
        for path in group_paths
    }
    with scratch_space(spark):
        lookup_df = materialize(
            backfill_df.select(named(id_column), value.alias("_lost")).dropna()
        )
        if remaining_paths := sorted({*paths} - paths_to_rewrite):
            nulls_df = _read_partitions(
                spark, table, remaining_paths, _string_field(key)
            ).filter(value.isNull())
            paths_to_rewrite.update(
                _collect_partition_paths(
                    partitions_df,
                    nulls_df.join(lookup_df, id_column).select(named(key)),
                )
            )
        if paths_to_rewrite:
            existing_df = _read_partitions(
                spark, table, sorted(paths_to_rewrite), _string_field(key)
            )
            filled_df = existing_df.filter(value.isNull()).join(
                lookup_df, id_column, "left"
            )
            non_null_df = existing_df.filter(value.isNotNull()).withColumn(
                column, value.cast(target_type)
            )
            updated_df = non_null_df.unionByName(
                filled_df.withColumn(column, F.col("_lost")).drop("_lost")
            )
            _rewrite_partitions(updated_df, table, key, files_per_folder)
    return len(paths_to_rewrite)


def append_numbered(
    batch_df: DataFrame,
    table: str,
    id_column: str,
    order_by: Sequence[str],
    cut_by: str | None = None,
) -> None:
    """Append rows with new IDs, continuing the ``row_no`` sequence in ``order_by`` order.

    Rows with the same ID must be exact duplicates. Each batch is committed atomically as a single
    partition, so the stored sequence has no gaps.

    ``cut_by`` is a column with little overlap between batches and defaults to the ID. Existing IDs
    are looked up only within the batch's range of that column, which avoids a full table scan.
    """
    spark = batch_df.sparkSession
    recover_pending_swap(spark, table)
    existing_df = read_parquet_or_empty(spark, table, batch_df.schema)
    next_row_no = 1
    if batch_starts := folders.list_partition_numbers(spark, table, _LOAD_KEY):
        last_batch_df = read_parquet_or_empty(
            spark, f"{table}/{_LOAD_KEY}={batch_starts[-1]}", "row_no bigint"
        )
        next_row_no += last_batch_df.agg(F.max("row_no")).first()[0]
        existing_df = existing_df.filter(_min_max_filter(batch_df, cut_by or id_column))
    with scratch_space(spark):
        numbered_df = with_row_number(
            _get_new_records(batch_df, existing_df, id_column),
            order_by,
            start=next_row_no,
        )
        with replacing_folders(spark, table) as staging_path:
            write_table(
                numbered_df.withColumn(_LOAD_KEY, F.lit(next_row_no)),
                staging_path,
                [_LOAD_KEY],
            )


def _validate_columns(delivery: DataFrame, table: str, key: str) -> None:
    spark = delivery.sparkSession
    last_partition = max(folders.list_partitions(spark, table), default=None)
    if last_partition is None:
        return
    if last_partition.partition("=")[0] != key:
        raise ValueError(f"{table} is not partitioned by {key}")
    if missing_columns := {*spark.read.parquet(f"{table}/{last_partition}").columns} - {
        *delivery.columns
    }:
        raise ValueError(
            f"the delivery lacks these columns of {table}: {sorted(missing_columns)}"
        )


def _get_new_records(rows: DataFrame, stored: DataFrame, id_column: str) -> DataFrame:
    """Return one row per ID not in ``stored``. The anti join reuses the deduplication shuffle."""
    return deduplicate_by_id(rows, id_column).join(
        stored.select(id_column), id_column, "left_anti"
    )


def _min_max_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching nulls and values within the range of ``column`` in ``rows``.

    The bounds are literals, which lets Spark skip files using their statistics.
    """
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower_bound, upper_bound = (typed_literal(rows, column, bound) for bound in bounds)
    return F.col(column).between(lower_bound, upper_bound) | F.isnull(column)


def _list_partitions(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Return each partition's key (as a string), ``_path`` and data file ``count``."""
    files_df = list_data_files(spark, table, [key])
    return files_df.groupBy(
        named(key), dirname(F.col("file_path")).alias("_path")
    ).count()


def _collect_partition_paths(
    partitions_df: DataFrame, keys: DataFrame | None = None
) -> list[str]:
    """Collect partition paths, optionally restricted to the partition values in ``keys``.

    Only existing partitions are collected, which is less data than Spark lists to plan a scan.
    """
    if keys is not None:
        join_condition = named(keys.columns[0]).eqNullSafe(F.col("_named"))
        partitions_df = partitions_df.join(
            keys.toDF("_named").distinct(), join_condition, "left_semi"
        )
    return sorted(path for (path,) in partitions_df.select("_path").collect())


def _string_field(key: str) -> StructField:
    """Return a string field for the partition key, so hour=07 is not rewritten as hour=7."""
    return StructField(key, StringType())


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[list[str], StructType]]:
    """Split partition paths into groups with compatible types, each with its merged schema."""
    try:
        df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
            *paths
        )
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        middle = len(paths) // 2
        return _group_paths_by_schema(spark, paths[:middle]) + _group_paths_by_schema(
            spark, paths[middle:]
        )
    return [(paths, df.schema)]


def _read_partitions(
    spark: SparkSession, table: str, paths: list[str], key: StructField
) -> DataFrame:
    """Read the given partitions, merging the schemas of all their files."""
    reader = spark.read.option("basePath", table)
    dfs = [
        reader.schema(StructType([*schema, key])).parquet(*group_paths)
        for group_paths, schema in _group_paths_by_schema(spark, paths)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _rewrite_partitions(
    rows: DataFrame,
    table: str,
    key: str,
    files_per_folder: int,
    may_add_folders: bool = False,
) -> None:
    spark = rows.sparkSession
    with replacing_folders(spark, table) as staging_path:
        write_aligned(rows, staging_path, [key], files_per_folder)
        if not _checksums_match(
            read_parquet_or_empty(spark, staging_path, rows.schema), rows
        ):
            raise RuntimeError(
                f"the rows in {staging_path} differ from their source; {table} is intact"
            )
        new_partitions = {*folders.list_partitions(spark, staging_path)} - {
            *folders.list_partitions(spark, table)
        }
        if new_partitions and not may_add_folders:
            raise RuntimeError(
                f"{table} spells these folders differently: {sorted(new_partitions)}"
            )


def _checksums_match(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Compare row counts and sums of row hashes, which requires no sort or join."""
    # Spark cannot hash maps, so convert them to JSON. It also skips nulls, so hash null flags too.
    columns = [
        F.to_json(named(name)) if "map<" in dtype else named(name)
        for name, dtype in left_df.dtypes
    ]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20,0)"
    )
    signed_df = left_df.select(F.lit(1).alias("rows"), row_hash.alias("hash")).union(
        right_df.select(F.lit(-1), -row_hash)
    )
    return not any(signed_df.agg(F.sum("rows"), F.sum("hash")).first())
