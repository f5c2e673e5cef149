"""Small-file diagnostics and compaction planning based on a file listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.functions.paths import (
    TARGET_FILE_BYTES,
    folder_and_ancestors,
    dirname,
    is_data_file,
    is_uncommitted,
    estimate_name_node_gb,
    basename,
)
from clickyard.operators.packing import pack_bins_in_order


def compute_dataset_costs(listing_df: DataFrame) -> DataFrame:
    """Compute each dataset's file counts, NameNode memory and savings at one file per folder."""
    path = F.col("file_path")
    folder_stats_df = listing_df.groupBy("dataset", dirname(path)).agg(
        F.count("*").alias("files"),
        F.count_if(is_data_file(path)).alias("data_files"),
        F.sum(F.when(is_data_file(path), F.col("size_bytes"))).alias("bytes"),
    )
    data_folder_count = F.count_if(F.col("data_files") > 0)
    return folder_stats_df.groupBy("dataset").agg(
        F.sum("files").alias("file_count"),
        estimate_name_node_gb(F.sum("files")).alias("memory_gb"),
        F.sum("data_files").alias("data_files"),
        data_folder_count.alias("data_folders"),
        _sum_or_zero("bytes").alias("data_bytes"),
        (F.sum("data_files") - data_folder_count).alias("spare_files"),
    )


def find_incomplete_writes(listing_df: DataFrame) -> DataFrame:
    """Find datasets that lack a ``_SUCCESS`` marker or contain uncommitted files.

    Uncommitted files are invisible to readers but consume storage and NameNode memory. If the
    latest one is recent, the write may still be in progress.
    """
    path = F.col("file_path")
    uncommitted = is_uncommitted(path)
    dataset_stats_df = listing_df.groupBy("dataset").agg(
        F.bool_or((basename(path) == "_SUCCESS") & ~uncommitted).alias(
            "marked_complete"
        ),
        F.count_if(is_data_file(path) & ~uncommitted).alias("committed_files"),
        F.count_if(uncommitted).alias("leftover_files"),
        _sum_or_zero(F.when(uncommitted, F.col("size_bytes"))).alias("leftover_bytes"),
        F.max(F.when(uncommitted, F.col("modified_at"))).alias("last_leftover_at"),
    )
    return dataset_stats_df.filter(
        ~F.col("marked_complete") | (F.col("leftover_files") > 0)
    )


def roll_up_folders(listing_df: DataFrame) -> DataFrame:
    """Compute the recursive file count, total size and last modification time of each folder.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    folder_stats_df = listing_df.groupBy(dirname(F.col("file_path")).alias("home")).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    direct_file_count = F.when(F.col("folder") == F.col("home"), F.col("files"))
    return (
        folder_stats_df.withColumn(
            "folder", F.explode(folder_and_ancestors(F.col("home")))
        )
        .groupBy("folder")
        .agg(
            F.sum("files").alias("file_count"),
            _sum_or_zero(direct_file_count).alias("direct_files"),
            _sum_or_zero("bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def plan_compaction(
    listing_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each folder's small data files in path order, up to ``target_bytes`` per group."""
    path = F.col("file_path")
    small_files_df = listing_df.filter(
        is_data_file(path) & F.col("size_bytes").between(0, target_bytes - 1)
    )
    candidates_df = small_files_df.select(
        path, dirname(path).alias("folder"), "size_bytes"
    )
    return pack_bins_in_order(
        candidates_df, "folder", "file_path", "size_bytes", target_bytes
    ).select(
        path,
        "folder",
        F.col("bin_no").alias("group_no"),
        F.col("bin_items").alias("group_files"),
        F.col("bin_size").alias("group_bytes"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
