"""Tests for table maintenance operations, including crash recovery and idempotency."""

import pytest
from pyspark.sql import functions as F

from clickyard import folders
from clickyard.sinks import maintenance
from clickyard.sinks.layout import write_aligned, write_table
from clickyard.sinks.maintenance import (
    append_numbered,
    compact_table,
    merge_new_rows,
    widen_column,
)
from clickyard.sinks.swap import changes_path
from clickyard.sources.tables import read_parquet_or_empty
from tests.helpers import (
    assert_same_rows,
    make_df,
    list_parquet_files,
    stopped_at_rename,
)

SCHEMA = "id bigint, note string, day string"
STORED_ROWS = [
    (n, [None, "", "same"][n % 3], ["01", "a/b c", None, "03"][n % 4])
    for n in range(48)
]


@pytest.fixture
def table(tmp_path) -> str:
    return f"{tmp_path}/table"


def test_compaction_preserves_rows_and_is_idempotent(spark, table):
    rows = STORED_ROWS * 2 + [(99, "alone", "single")]
    write_table(make_df(spark, SCHEMA, rows).repartition(5), table, ["day"])
    small_files = list_parquet_files(table)
    assert compact_table(spark, table, "day") == 4
    compacted_files = list_parquet_files(table)
    assert len(compacted_files) == 5
    assert [file.parent.name for file in set(compacted_files) & set(small_files)] == [
        "day=single"
    ]
    assert len(list_parquet_files(changes_path(table))) == len(small_files) - 1
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), rows)
    assert (
        compact_table(spark, table, "day") == 0
        and list_parquet_files(table) == compacted_files
    )


def test_compaction_merges_file_schemas(spark, table):
    spark.range(1).write.parquet(f"{table}/day=1")
    evolved_df = spark.range(1, 2).withColumn("a.b", F.create_map(F.lit("k"), F.lit(1)))
    evolved_df.write.mode("append").parquet(f"{table}/day=1")
    assert compact_table(spark, table, "day") == 1
    assert_same_rows(spark.read.parquet(table), [(0, None, 1), (1, [("k", 1)], 1)])


def test_compaction_handles_table_with_only_null_partition(spark, table):
    rows = [row for row in STORED_ROWS if row[2] is None]
    write_table(make_df(spark, SCHEMA, rows).repartition(3), table, ["day"])
    assert compact_table(spark, table, "day") == 1
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), rows)


@pytest.mark.parametrize("rename_no", [0, 1, 4, 7])
def test_rerun_completes_interrupted_compaction(spark, table, rename_no):
    write_table(make_df(spark, SCHEMA, STORED_ROWS).repartition(3), table, ["day"])
    with stopped_at_rename(rename_no):
        compact_table(spark, table, "day")
    compact_table(spark, table, "day")
    assert len(list_parquet_files(table)) == 4
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), STORED_ROWS)


def test_corrupt_rewrite_is_not_committed(spark, table, monkeypatch):
    write_table(make_df(spark, SCHEMA, STORED_ROWS).repartition(3), table, ["day"])
    files_before = list_parquet_files(table)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            maintenance,
            "write_aligned",
            lambda df, *args: write_aligned(df.fillna(""), *args),
        )
        compact_table(spark, table, "day")
    assert list_parquet_files(table) == files_before
    compact_table(spark, table, "day")
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), STORED_ROWS)


def test_merge_rewrites_only_partitions_with_new_rows(spark, table):
    write_aligned(make_df(spark, SCHEMA, STORED_ROWS), table, ["day"])
    files_before = list_parquet_files(table)
    new_rows = [(100, "late", "01"), (101, None, None), (102, "", "09")]
    batch_df = make_df(spark, SCHEMA, new_rows * 3 + STORED_ROWS[:8])
    assert merge_new_rows(batch_df, table, "id", "day") == 3
    files_after = list_parquet_files(table)
    assert len(files_after) == 5
    assert {file.parent.name for file in set(files_before) & set(files_after)} == {
        "day=03",
        "day=a%2Fb c",
    }
    assert_same_rows(
        read_parquet_or_empty(spark, table, SCHEMA), STORED_ROWS + new_rows
    )
    assert (
        merge_new_rows(batch_df, table, "id", "day") == 0
        and list_parquet_files(table) == files_after
    )


@pytest.mark.parametrize("rename_no", [1, 2])
def test_rerun_completes_interrupted_merge(spark, table, rename_no):
    merge_new_rows(make_df(spark, SCHEMA, STORED_ROWS[:40]), table, "id", "day")
    batch_df = make_df(spark, SCHEMA, STORED_ROWS[30:])
    with stopped_at_rename(rename_no):
        merge_new_rows(batch_df, table, "id", "day")
    merge_new_rows(batch_df, table, "id", "day")
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), STORED_ROWS)


def test_row_numbers_stay_contiguous_across_empty_duplicate_and_interrupted_batches(
    spark, table
):
    def append_ids(*ids):
        append_numbered(make_df(spark, "id bigint", zip(ids)), table, "id", ["id"])

    append_ids()
    append_ids(30, 10, 10)
    append_ids(10, 30)
    with stopped_at_rename(0):
        append_ids(20, 30, 5)
    append_ids(1, 20)
    numbered_df = read_parquet_or_empty(spark, table, "id bigint, row_no bigint")
    assert_same_rows(numbered_df, [(10, 1), (30, 2), (5, 3), (20, 4), (1, 5)])


def test_append_skips_existing_ids_with_overlapping_or_null_range_values(spark, table):
    batches = [
        [(1, 10), (2, 20), (3, None)],
        [(2, 20), (3, None), (4, 30)],
        [(3, None), (5, None)],
    ]
    for batch in batches:
        append_numbered(
            make_df(spark, "id bigint, at int", batch), table, "id", ["id"], cut_by="at"
        )
    numbered_df = read_parquet_or_empty(spark, table, "id bigint, row_no bigint")
    assert_same_rows(numbered_df, [(n, n) for n in range(1, 6)])


def test_compaction_of_empty_table_is_noop(spark, table):
    write_table(make_df(spark, SCHEMA, []), table, ["day"])
    assert compact_table(spark, table, "day") == 0


def test_compaction_rejects_wrong_partition_column(spark, table):
    write_table(make_df(spark, SCHEMA, STORED_ROWS).repartition(3), table, ["day"])
    with pytest.raises(ValueError, match="day"):
        compact_table(spark, table, "note")


def test_merge_rejects_missing_column_or_wrong_partition_column(spark, table):
    batch_df = make_df(spark, SCHEMA, STORED_ROWS)
    merge_new_rows(batch_df, table, "id", "day")
    with pytest.raises(ValueError, match="lacks.*note"):
        merge_new_rows(batch_df.drop("note"), table, "id", "day")
    with pytest.raises(ValueError, match="not partitioned by note"):
        merge_new_rows(batch_df, table, "id", "note")


def test_merge_preserves_column_present_only_in_earlier_partition(spark, table):
    spark.range(1).withColumn("coupon", F.lit("SPRING")).write.parquet(f"{table}/day=1")
    spark.range(1, 2).write.parquet(f"{table}/day=2")
    assert merge_new_rows(
        make_df(spark, "id bigint, day int", [(0, 1), (5, 1)]), table, "id", "day"
    )
    merged_df = read_parquet_or_empty(spark, table, "id bigint, coupon string, day int")
    assert_same_rows(merged_df, [(0, "SPRING", 1), (5, None, 1), (1, None, 2)])


@pytest.mark.parametrize("rename_no", [0, 1, 2])
def test_next_writer_completes_interrupted_overwrite(spark, table, rename_no):
    write_aligned(make_df(spark, SCHEMA, STORED_ROWS[:10]), table, ["day"])
    with stopped_at_rename(rename_no):
        write_aligned(make_df(spark, SCHEMA, STORED_ROWS[10:30]), table, ["day"])
    merge_new_rows(make_df(spark, SCHEMA, STORED_ROWS[29:]), table, "id", "day")
    assert_same_rows(read_parquet_or_empty(spark, table, SCHEMA), STORED_ROWS[10:])
    assert folders.list_names(spark, f"{changes_path(table)}/_pending") == []


def test_compaction_respects_per_partition_file_limit(spark, table):
    spark.range(0, 90, 1, 2).write.parquet(f"{table}/day=1")
    spark.range(0, 90, 1, 9).write.parquet(f"{table}/day=2")
    assert compact_table(spark, table, "day", files_per_folder=2) == 1
    assert (
        len(list_parquet_files(table)) == 4 and spark.read.parquet(table).count() == 180
    )
    assert compact_table(spark, table, "day", files_per_folder=2) == 0


def test_widen_column_rewrites_only_partitions_needing_upcast_or_backfill(spark, table):
    rows_by_type = {
        "int": [(1, 7), (2, None), (3, None)],
        "bigint": [(4, None)],
        "long": [(5, None)],
    }
    for day, (dtype, rows) in enumerate(rows_by_type.items()):
        partition_df = make_df(spark, f"id int, n {dtype}", rows).withColumn(
            "note", F.lit(dtype)
        )
        partition_df.coalesce(1).write.parquet(f"{table}/day={day}")
    untouched_files = list_parquet_files(f"{table}/day=2")
    backfill_df = make_df(
        spark,
        "id int, n bigint",
        [(1, 2**40), (2, 2**41), (4, 2**42), (5, None), (9, 1)],
    )
    assert widen_column(table, "day", "n", backfill_df, "id") == 2
    expected = [(1, 7, "int", 0), (2, 2**41, "int", 0), (3, None, "int", 0)]
    expected += [(4, 2**42, "bigint", 1), (5, None, "long", 2)]
    assert_same_rows(spark.read.option("mergeSchema", True).parquet(table), expected)
    assert list_parquet_files(f"{table}/day=2") == untouched_files
    assert widen_column(table, "day", "n", backfill_df, "id") == 0
