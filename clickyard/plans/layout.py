"""Jobs that write tables with a specific file layout and audit the layout of existing tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.events import EVENT_TYPES
from clickyard.functions.numbers import bucket_index
from clickyard.functions.paths import estimate_name_node_gb
from clickyard.operators.file_costs import (
    compute_dataset_costs,
    roll_up_folders,
    plan_compaction,
    find_incomplete_writes,
)
from clickyard.operators.id_ranges import id_range_aggregates
from clickyard.operators.order_check import audit_sort_order
from clickyard.sinks.layout import (
    data_files,
    read_with_file_paths,
    write_aligned,
    write_with_file_row_limit,
    write_sorted_ranges,
    write_table,
)
from clickyard.sources.tables import FILE_LISTING, ID_RECORDS, SHOP_EVENTS
from clickyard.workspace import new_temp_path


def bucket_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Write records to 20 bucket partitions (one file each by default) and return their stats."""
    output_dir = output_dir or new_temp_path(spark, "buckets")
    records = ID_RECORDS.read(spark, data_dir).withColumn(
        "bucket_no", bucket_index("id")
    )
    write_aligned(records, output_dir, ["bucket_no"], files_per_folder)
    written = read_with_file_paths(spark, output_dir, records.schema)
    return written.groupBy("bucket_no").agg(*id_range_aggregates(), data_files())


def bucket_write_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, tasks: int = 100
) -> DataFrame:
    """Compare output file counts and NameNode memory with and without repartitioning by bucket."""
    output_dir = output_dir or new_temp_path(spark, "bucket-audit")
    records = ID_RECORDS.read(spark, data_dir).withColumn(
        "bucket_no", bucket_index("id")
    )
    write_table(records.repartition(tasks, "id"), f"{output_dir}/direct", ["bucket_no"])
    write_aligned(records, f"{output_dir}/aligned", ["bucket_no"])
    reports = (
        read_with_file_paths(spark, f"{output_dir}/{layout}", records.schema)
        .groupBy(F.lit(layout).alias("layout"), "bucket_no")
        .agg(F.count("*").alias("row_count"), data_files())
        .withColumn("memory_gb", estimate_name_node_gb(F.col("data_files")))
        for layout in ("direct", "aligned")
    )
    return reduce(DataFrame.unionByName, reports)


def range_sorted_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records as 100 equal-sized, sorted id ranges and audit the output's sort order."""
    output_dir = output_dir or new_temp_path(spark, "ranges")
    write_sorted_ranges(ID_RECORDS.read(spark, data_dir), output_dir, "id")
    written = spark.read.schema("id bigint, range_no int").parquet(output_dir)
    return audit_sort_order(written, "range_no")


def skew_capped_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 100
) -> DataFrame:
    """Write events partitioned by type in the fewest files, each capped at 1/``parts`` of all rows."""
    output_dir = output_dir or new_temp_path(spark, "event-groups")
    event_type = F.col("event_type")
    event_group = F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise("other")
    events = SHOP_EVENTS.read(spark, data_dir).withColumn("event_group", event_group)
    max_file_rows = max(1, (events.count() + parts - 1) // parts)
    write_with_file_row_limit(
        events, output_dir, "event_group", max_file_rows, stored=True
    )
    rows_per_file = (
        read_with_file_paths(spark, output_dir, events.schema)
        .groupBy("event_group", "file")
        .count()
    )
    return rows_per_file.groupBy("event_group").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("data_files"),
        F.max("count").alias("largest_file_rows"),
    )


def dataset_file_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's file count, NameNode memory and potential savings from compaction."""
    return compute_dataset_costs(FILE_LISTING.read(spark, data_dir))


def unfinished_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that are incomplete or contain uncommitted files after a failed write."""
    return find_incomplete_writes(FILE_LISTING.read(spark, data_dir))


def folder_file_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file counts and sizes recursively per folder to locate small-file hotspots."""
    return roll_up_folders(FILE_LISTING.read(spark, data_dir))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the compaction of each folder's small files into files of at most 128 MiB."""
    return plan_compaction(FILE_LISTING.read(spark, data_dir))
