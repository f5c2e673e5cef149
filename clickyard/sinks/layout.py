"""Partitioned Parquet writers that control the number of files per output partition.

A plain ``partitionBy`` lets every task open a file in every partition: 100 tasks and 20 partitions
produce 2,000 small files. These writers colocate each partition's rows first. Rerunning a write
replaces its previous output, as described in :mod:`clickyard.sinks.swap`.
"""

from collections.abc import Sequence
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from clickyard import folders
from clickyard.columns import parse_schema, named
from clickyard.functions.numbers import bucket_index, interval_index, integer_divide
from clickyard.functions.paths import TARGET_FILE_BYTES
from clickyard.operators.ordering import with_row_index_by_key, compute_range_bounds
from clickyard.session import session_settings, get_parallelism
from clickyard.sinks.swap import replacing_output
from clickyard.sources.tables import create_empty_df
from clickyard.workspace import materialize, scratch_space

_OPEN_FILES_PER_TASK = 4
# Enough for one task per day of a month, even in a small session.
_MIN_WRITE_TASKS = 32
_MAX_WRITE_TASKS = 50_000


def write_table(
    rows: DataFrame, path: str, keys: Sequence[str] = (), max_file_rows: int = 0
) -> None:
    """Write rows as Parquet partitioned by ``keys``, without a shuffle."""
    options = {
        "maxRecordsPerFile": max_file_rows,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    with replacing_output(rows.sparkSession, path) as write_path:
        rows.write.mode("append").options(**options).partitionBy(*keys).parquet(
            write_path
        )


def write_split(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write to two or three partitions, using concurrent file writers to avoid a sort."""
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)}
    with session_settings(rows.sparkSession, settings):
        write_table(rows, path, keys)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a full-table write to ``path`` completed successfully."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def write_aligned(
    rows: DataFrame, path: str, keys: Sequence[str], files_per_folder: int | Column = 1
) -> None:
    """Write one file per output partition, regardless of size, using a single shuffle.

    Each file is written by one task. For partitions too large for one task, increase
    ``files_per_folder``, which takes an integer or an expression over the keys. Each input
    partition then maps to one of an output partition's files.
    """
    write_table(
        _distribute_files_round_robin(
            rows, keys, F.lit(files_per_folder).cast("bigint")
        ),
        path,
        keys,
    )


def write_gathered(rows: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Rebalance and write rows, so the file count depends on data size, not input partitioning."""
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_FILE_BYTES),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(rows.sparkSession, aqe_settings):
        write_table(rows.hint("rebalance"), path, keys)


def write_with_file_row_limit(
    rows: DataFrame, path: str, key: str, max_file_rows: int, stored: bool = False
) -> None:
    """Write each partition as the fewest files of at most ``max_file_rows`` rows, in parallel.

    Any row numbering within a partition works for assigning rows to files, so rows are indexed in
    place and shuffled only once, directly to their file. This requires two reads with the same row
    order, so the input is materialized first unless ``stored`` indicates it is read from files.
    """
    spark = rows.sparkSession
    num_tasks = get_parallelism(spark)
    # Pin the split count, which would otherwise grow with the data and vary with executor count.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.maxPartitionNum": str(num_tasks),
    }
    with scratch_space(spark), session_settings(spark, split_settings):
        indexed_df = with_row_index_by_key(
            rows if stored else materialize(rows), key, "_place"
        )
        file_index = integer_divide(F.col("_place"), max_file_rows)
        repartitioned_df = indexed_df.repartitionById(
            num_tasks, bucket_index(F.hash(key) + file_index, num_tasks)
        )
        write_table(
            repartitioned_df.drop("_place"), path, [key], max_file_rows=max_file_rows
        )


def write_sorted_ranges(
    rows: DataFrame, path: str, key: str, num_ranges: int = 100
) -> None:
    """Write equal-sized, disjoint ranges of a unique key as partitions ``range_no=0`` and up.

    Full rows are shuffled and written only once. A range that spans several tasks gets one file
    per task, and its rows are fully sorted when those files are read in name order.
    """
    range_no = interval_index(F.col(key), compute_range_bounds(rows, key, num_ranges))
    repartitioned_df = rows.repartitionByRange(get_parallelism(rows.sparkSession), key)
    sorted_df = repartitioned_df.withColumn("range_no", range_no).sortWithinPartitions(
        "range_no", key
    )
    write_table(sorted_df, path, ["range_no"])


def read_with_file_paths(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet output, adding a ``file`` column with each row's source file path."""
    parsed_schema = parse_schema(schema)
    if not folders.exists(spark, path):
        return create_empty_df(
            spark, StructType([*parsed_schema, StructField("file", StringType())])
        )
    df = spark.read.schema(parsed_schema).parquet(path)
    return df.withColumn("file", F.col("_metadata.file_path"))


def data_files() -> Column:
    """Return an aggregate counting the distinct files in a :func:`read_with_file_paths` result."""
    return F.count_distinct("file").alias("data_files")


def _distribute_files_round_robin(
    rows: DataFrame, keys: Sequence[str], files_per_folder: Column
) -> DataFrame:
    """Assign output files to tasks round-robin, since hashing would distribute them unevenly.

    Date and integer keys map directly to a task. Other keys are collected and indexed first.
    """
    spark = rows.sparkSession
    last_key = named(keys[-1])
    file_index = F.col("_file_no")
    rows = rows.withColumn("_file_no", F.spark_partition_id() % files_per_folder)
    key_type = rows.select(last_key).schema[0].dataType
    if isinstance(key_type, (DateType, IntegralType)):
        num_tasks = _next_prime(max(get_parallelism(spark), _MIN_WRITE_TASKS))
        key_offset = (
            F.zeroifnull(
                F.unix_date(last_key) if isinstance(key_type, DateType) else last_key
            )
            % num_tasks
        )
        first_task_id = (
            F.hash(F.lit(0), *map(named, keys[:-1])).cast("bigint")
            + key_offset * files_per_folder
        )
        return rows.repartitionById(
            num_tasks, bucket_index(first_task_id + file_index, num_tasks)
        ).drop(file_index)

    rows = rows.withColumn("_file", F.xxhash64(*map(named, keys), file_index))
    file_ids = rows.select("_file").distinct().limit(_MAX_WRITE_TASKS).toArrow()
    num_tasks = max(len(file_ids), 1)
    task_lookup = file_ids.append_column(
        "_task", pa.array(range(len(file_ids)), pa.int32())
    )
    assigned_df = rows.join(
        F.broadcast(spark.createDataFrame(task_lookup)), "_file", "left"
    )
    task_id = F.coalesce("_task", bucket_index("_file", num_tasks))
    return assigned_df.repartitionById(num_tasks, task_id).drop(
        "_file", "_file_no", "_task"
    )


def _next_prime(minimum: int) -> int:
    """Return the smallest prime greater than or equal to ``minimum``.

    A prime task count lets keys with a fixed stride, such as 10, still spread across all tasks.
    """
    return next(
        n
        for n in count(minimum)
        if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
