"""Tests for the on-disk file layout produced by the writers."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickyard.operators.order_check import audit_sort_order
from clickyard.plans import layout, profiling
from clickyard.session import session_settings
from clickyard.sinks.layout import write_aligned, write_with_file_row_limit, write_table
from clickyard.sinks.quarantine import (
    OUTPUT_COL,
    accepted_path,
    reconcile_row_counts,
    route_rows,
    write_routed,
)
from clickyard.sources.tables import ID_RECORDS, SHOP_EVENTS, read_parquet_or_empty
from tests.helpers import assert_same_rows, list_parquet_files, collect_rows


def files_per_folder(path) -> Counter:
    return Counter(file.parent.name for file in list_parquet_files(path))


def get_writer_task_ids(path) -> set[str]:
    return {file.name.split("-")[1] for file in list_parquet_files(path)}


def test_aligned_write_creates_one_file_per_partition_regardless_of_session_config(
    spark, tmp_path
):
    df = spark.range(0, 100_000, 1, 100).withColumn("key", F.col("id") % 20)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "10",
    }
    with session_settings(spark, settings):
        write_aligned(df, str(tmp_path), ["key"])
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    assert files_per_folder(tmp_path) == {f"key={key}": 1 for key in range(20)}


@pytest.mark.parametrize(
    "key", ["bucket", "date_from_unix_date(bucket)", "concat('k', bucket)"]
)
def test_aligned_write_uses_one_task_per_partition_on_skewed_data(spark, tmp_path, key):
    bucket = F.when(F.col("id") < 2000, F.col("id") % 20).otherwise(0).cast("int")
    df = spark.range(0, 200_000, 1, 16).withColumn("bucket", bucket)
    df = df.withColumn("key", F.expr(key))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    ):
        write_aligned(df, str(tmp_path), ["key"])
    assert list(files_per_folder(tmp_path).values()) == [1] * 20
    assert len(get_writer_task_ids(tmp_path)) == 20


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_aligned_write_splits_only_requested_partitions(spark, tmp_path, key_type):
    hot_flag = (F.col("id") % 100 > 0).cast("int").cast(key_type)
    df = spark.range(0, 20_000, 1, 16).withColumn("hot", hot_flag)
    write_aligned(df, str(tmp_path), ["hot"], F.when(F.col("hot") == 1, 4).otherwise(1))
    assert files_per_folder(tmp_path) == {"hot=0": 1, "hot=1": 4}
    assert spark.read.parquet(str(tmp_path)).distinct().count() == 20_000


def test_aligned_write_of_empty_input_succeeds_without_data_files(spark, tmp_path):
    df = spark.range(9).filter("id < 0").withColumn("key", F.col("id").cast("string"))
    write_aligned(df, str(tmp_path), ["key"])
    assert (tmp_path / "_SUCCESS").exists() and not list_parquet_files(tmp_path)


def test_quarantine_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 9000, 1, 16).withColumn("key", F.col("id") % 2)
    write_routed(
        route_rows(df, F.col("id") % 3 > 0, ["id", "key"], ["id"]), str(tmp_path), "key"
    )
    assert len(list_parquet_files(tmp_path / "output=accepted")) == 2
    assert len(get_writer_task_ids(tmp_path / "output=quarantine")) == 8


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (layout.bucket_partitioned_write, ID_RECORDS),
        (layout.range_sorted_write, ID_RECORDS),
        (layout.skew_capped_write, SHOP_EVENTS),
    ],
)
def test_writers_overwrite_existing_output_and_preserve_all_columns(
    spark, awkward_dir, tmp_path, job, table
):
    write_table(spark.range(3).withColumn("stale", F.lit(1)), str(tmp_path), ["stale"])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        job(spark, awkward_dir, str(tmp_path))
    source_df = table.read(spark, awkward_dir)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(source_df.columns),
        collect_rows(source_df),
    )


def test_file_audit_counts_match_files_on_disk(spark, awkward_dir, empty_dir, tmp_path):
    report = collect_rows(
        layout.bucket_write_file_audit(spark, awkward_dir, str(tmp_path))
    )
    row_counts = Counter(
        row[0] % 20 for row in collect_rows(ID_RECORDS.read(spark, awkward_dir))
    )
    expected = [
        (
            strategy,
            bucket_no,
            num_rows,
            num_files := file_counts[f"bucket_no={bucket_no}"],
            num_files / 1e6,
        )
        for strategy in ("direct", "aligned")
        for file_counts in [files_per_folder(tmp_path / strategy)]
        for bucket_no, num_rows in row_counts.items()
    ]
    assert sorted(report) == sorted(expected)
    for strategy, _, num_rows, num_files, _ in report:
        assert (
            num_files == 1
            if strategy == "aligned"
            else 1 < num_files <= min(100, num_rows)
        )
    assert layout.bucket_write_file_audit(spark, empty_dir).isEmpty()


def test_range_sorted_files_are_globally_sorted_when_read_in_order(
    spark, awkward_dir, tmp_path
):
    layout.range_sorted_write(spark, awkward_dir, str(tmp_path))
    files = [
        file
        for n in range(100)
        for file in list_parquet_files(tmp_path / f"range_no={n}")
    ]
    ids = [n for file in files for n in pq.read_table(file)["id"].to_pylist()]
    assert ids == sorted(
        row[0] for row in collect_rows(ID_RECORDS.read(spark, awkward_dir))
    )


def test_row_limited_write_fills_files_and_uses_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 2050, 1, 7).select(
        F.lit("copy").alias("text"), F.when(F.col("id") % 41 > 0, "hot").alias("key")
    )
    write_with_file_row_limit(df, str(tmp_path), "key", 60)
    hot_files = list_parquet_files(tmp_path / "key=hot")
    assert (
        sorted(pq.read_metadata(file).num_rows for file in hot_files)
        == [20] + [60] * 33
    )
    assert len(get_writer_task_ids(tmp_path / "key=hot")) == 8
    assert len(list_parquet_files(tmp_path)) == len(hot_files) + 1


def test_sort_audit_counts_out_of_order_rows_within_and_across_splits(spark, tmp_path):
    ids = random.Random(1).sample(range(10**6), 5000)
    (tmp_path / "part=7").mkdir()
    for name in "ab":
        pq.write_table(
            pa.table({"id": ids}), tmp_path / "part=7" / name, row_group_size=99
        )
    num_out_of_order = sum(current < previous for previous, current in pairwise(ids))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        report_df = audit_sort_order(spark.read.parquet(str(tmp_path)), "part")
        assert_same_rows(
            report_df, [(7, 10_000, min(ids), max(ids), 2 * num_out_of_order)]
        )


def test_reconciliation_raises_on_row_count_mismatch(spark, tmp_path):
    write_table(
        route_rows(spark.range(10), F.col("id") > 2, ["id"], ["id"]),
        str(tmp_path),
        [OUTPUT_COL],
    )
    reconcile_row_counts(spark, str(tmp_path), 10)
    with pytest.raises(RuntimeError, match="holds 10 rows"):
        reconcile_row_counts(spark, str(tmp_path), 11)


def test_validation_writes_each_valid_event_once(spark, shop_dir, tmp_path):
    violations_df = profiling.event_domain_validation(spark, shop_dir, str(tmp_path))
    invalid_ids = {row[0] for row in collect_rows(violations_df)}
    valid_rows = {
        row
        for row in collect_rows(SHOP_EVENTS.read(spark, shop_dir))
        if row[0] not in invalid_ids
    }
    assert invalid_ids and valid_rows
    assert_same_rows(
        read_parquet_or_empty(spark, accepted_path(str(tmp_path)), SHOP_EVENTS.schema),
        valid_rows,
    )
