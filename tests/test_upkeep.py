"""Tests for the reports returned by table maintenance jobs."""

from datetime import date, datetime

from clickyard.plans.upkeep import (
    backfill_numbers,
    compact_messages,
    compare_with_snapshot,
    merge_late_events,
)
from clickyard.sinks.layout import write_aligned
from tests.helpers import (
    assert_same_rows,
    make_df,
    list_parquet_files,
    stopped_at_rename,
)

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, event_type string"
FIRST = datetime(2024, 1, 1, 9)
SECOND = datetime(2024, 1, 2, 9)


def test_compaction_reports_daily_stats_and_is_idempotent(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    for day, payload in [(1, "é"), (1, "é"), (1, None), (2, None)]:
        message_df = make_df(spark, "payload string", [(payload,)]).coalesce(1)
        message_df.write.mode("append").parquet(
            f"{table_path}/arrival_day=2024-01-0{day}"
        )
    single_file_day = (date(2024, 1, 2), 1, 1, 0, 1, 1)
    assert_same_rows(
        compact_messages(spark, table_path),
        [(date(2024, 1, 1), 3, 3, 4, 3, 1), single_file_day],
    )
    assert_same_rows(
        compact_messages(spark, table_path),
        [(date(2024, 1, 1), 3, 3, 4, 1, 1), single_file_day],
    )


def test_merge_reports_inserted_rows_per_day(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    initial_df = make_df(spark, EVENTS_SCHEMA, [(1, FIRST, "a"), (2, None, "a")])
    assert_same_rows(
        merge_late_events(initial_df, table_path),
        [(FIRST.date(), 0, 1, 1, 1), (None, 0, 1, 1, 1)],
    )
    late_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, FIRST, "a"), (3, None, "b"), *[(4, SECOND, None)] * 2],
    )
    expected = [
        (FIRST.date(), 1, 0, 1, 1),
        (None, 1, 1, 2, 1),
        (SECOND.date(), 0, 1, 1, 1),
    ]
    assert_same_rows(merge_late_events(late_df, table_path), expected)


def test_merge_partitions_extreme_timestamps_by_event_day(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    merge_late_events(
        make_df(spark, EVENTS_SCHEMA, zip(range(3), timestamps, "aaa")), table_path
    )
    report_df = merge_late_events(
        make_df(spark, EVENTS_SCHEMA, zip(range(3, 6), timestamps, "bbb")), table_path
    )
    assert_same_rows(report_df, [(ts.date(), 1, 1, 2, 1) for ts in timestamps])


def test_interrupted_merge_is_recovered_before_next_merge_counts_rows(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    merge_late_events(make_df(spark, EVENTS_SCHEMA, [(1, FIRST, "a")]), table_path)
    late_df = make_df(spark, EVENTS_SCHEMA, [(2, FIRST, "a")])
    with stopped_at_rename(1):
        merge_late_events(late_df, table_path)
    assert_same_rows(
        merge_late_events(late_df, table_path), [(FIRST.date(), 2, 0, 2, 1)]
    )


def test_snapshot_comparison_reflects_source_inserts_and_deletes(spark):
    snapshot_df = make_df(
        spark, EVENTS_SCHEMA, [(1, FIRST, "a"), (2, SECOND, "a"), (3, None, None)]
    )
    source_df = make_df(spark, EVENTS_SCHEMA, [(1, FIRST, "a"), (4, SECOND, "new")])
    expected = [("a", 2, SECOND, 1), (None, 1, None, 0), ("new", 0, None, 1)]
    assert_same_rows(compare_with_snapshot(source_df, snapshot_df), expected)


def test_backfill_restores_overflowed_numbers_idempotently_even_if_interrupted(
    spark, tmp_path
):
    numbers = {1: 5, 2: 2**63 - 1, 3: 2**63 - 1, 4: 2**63, 5: '"7"'}
    payloads = [
        (message_id, f'{{"number": {number}}}')
        for message_id, number in numbers.items()
    ]
    messages_df = make_df(spark, "message_id bigint, payload string", payloads)
    rows = [
        (n, 5 if n == 1 else None, (FIRST if n < 5 else SECOND).date()) for n in numbers
    ]
    initial_df = make_df(spark, "message_id bigint, number int, arrival_day date", rows)
    baseline_path = f"{tmp_path}/whole"
    interrupted_path = f"{tmp_path}/stopped"
    for table_path in (baseline_path, interrupted_path):
        write_aligned(initial_df, table_path, ["arrival_day"])

    total = 2**64 + 3
    unchanged_day = (SECOND.date(), 1, 1, 1, 0, 0)
    report_df = backfill_numbers(messages_df, baseline_path)
    assert_same_rows(report_df, [(FIRST.date(), 4, 3, 1, 5, total), unchanged_day])
    files_after_backfill = list_parquet_files(baseline_path)
    with stopped_at_rename(1):
        backfill_numbers(messages_df, interrupted_path)
    for table_path in (baseline_path, interrupted_path):
        report_df = backfill_numbers(messages_df, table_path)
        assert_same_rows(
            report_df, [(FIRST.date(), 4, 1, 1, total, total), unchanged_day]
        )
        assert ("number", "bigint") in spark.read.option("mergeSchema", True).parquet(
            table_path
        ).dtypes
    assert list_parquet_files(baseline_path) == files_after_backfill
