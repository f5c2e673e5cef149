"""Tests for streaming jobs across micro-batches, restarts and failures, using synthetic data."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clickyard.plans import feed_sql, streams, streams_sql
from clickyard.session import session_settings
from clickyard.sinks.layout import write_table
from clickyard.sources.tables import (
    FEED_LINES,
    SHOP_EVENTS,
    read_parquet_or_empty,
    stream_files,
)
from clickyard.streaming import views
from clickyard.streaming.appends import (
    start_day_table,
    start_line_numbering,
    start_resend_filter,
)
from clickyard.streaming.ingest import (
    ingest_feed,
    read_events,
    read_quarantine,
    start_ingest,
    start_record_ingest,
    trace_lines,
)
from clickyard.streaming.upserts import UpsertTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    list_parquet_files,
    collect_rows,
    run_sql,
    stopped_at_rename,
    append_to_table,
)


@contextmanager
def crash_after_storing(batch_no: int):
    """Inject a failure after the batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, current_batch_no):
            write_batch(batch_df, current_batch_no)
            if current_batch_no == batch_no:
                raise RuntimeError("a crash made up for the test")

        return original_foreach_batch(writer, write_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        with pytest.raises(StreamingQueryException, match="made up"):
            yield


def run_file_by_file(spark, start_query, table, data_dir, output_dir) -> None:
    stream_df = stream_files(
        spark, table.path(data_dir), table.schema, files_per_batch=1
    )
    start_query(stream_df, str(output_dir)).awaitTermination()


def run_with_crash_recovery(*job_args) -> None:
    with crash_after_storing(1):
        run_file_by_file(*job_args)
    run_file_by_file(*job_args)


def assert_numbered_by_batch_then_arrival(
    numbered_df, data_dir, batches: int = 3
) -> None:
    arrival_times = dict(
        collect_rows(run_sql("SELECT line_id, received_at FROM feed_lines", data_dir))
    )
    rows = sorted(
        collect_rows(numbered_df),
        key=lambda row: (row[1], arrival_times[row[0]], row[0]),
    )
    assert sorted(row[0] for row in rows) == sorted(arrival_times)
    assert [row[2] for row in rows] == list(range(1, len(arrival_times) + 1))
    assert len({row[1] for row in rows}) >= min(batches, len(arrival_times))


def assert_lines_deduplicated(deduped_df, data_dir) -> None:
    sql = "SELECT line, line_id FROM feed_lines WHERE line IS NOT NULL"
    source_rows = set(collect_rows(run_sql(sql, data_dir)))
    rows = collect_rows(deduped_df)
    assert set(rows) <= source_rows
    assert sorted(line for line, _ in rows) == sorted({line for line, _ in source_rows})


def test_ingest_returns_valid_events_with_processing_duration(spark, data_dir):
    start_time = time.time()
    events_df = streams.stream_event_ingest(spark, data_dir)
    elapsed_ms = (time.time() - start_time) * 1000
    sql = f"SELECT * EXCLUDE (ts) FROM ({feed_sql.VALID_EVENTS})"
    assert_matches_sql(events_df.drop("processing_duration"), sql, data_dir)
    for (duration,) in collect_rows(events_df.select("processing_duration")):
        assert duration.is_integer() and 0 <= duration <= elapsed_ms


def test_ingest_is_exactly_once_after_crash(spark, awkward_dir, tmp_path):
    job_args = (spark, start_ingest, FEED_LINES, awkward_dir, tmp_path)
    with crash_after_storing(1):
        run_file_by_file(*job_args)
    files_before_restart = set(list_parquet_files(tmp_path))
    run_file_by_file(*job_args)
    assert files_before_restart < set(list_parquet_files(tmp_path))
    events_df = read_events(spark, str(tmp_path))
    quarantine_df = read_quarantine(spark, str(tmp_path))
    metadata_cols = ("processing_duration", "run_no", "batch_no")
    assert_matches_sql(
        events_df.drop(*metadata_cols), feed_sql.VALID_EVENTS, awkward_dir
    )
    assert_matches_sql(
        quarantine_df.drop(*metadata_cols), feed_sql.INVALID_LINES, awkward_dir
    )
    assert_same_rows(
        events_df.select("batch_no", "run_no").distinct(), [(0, 1), (1, 1), (2, 2)]
    )

    files = list_parquet_files(tmp_path)
    run_file_by_file(*job_args)
    assert list_parquet_files(tmp_path) == files


def test_ingest_rejects_existing_output_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/output=accepted/batch_no=0")
    with pytest.raises(FileExistsError, match="no progress"):
        streams.stream_event_ingest(spark, awkward_dir, str(tmp_path))


def test_ingest_restart_is_idempotent(spark, awkward_dir, tmp_path):
    streams.stream_ingest_restart(spark, awkward_dir, str(tmp_path))
    rerun_df = streams.stream_ingest_restart(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, streams_sql.LINES_BY_RUN, awkward_dir)


def test_backfilled_file_is_ingested_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    for price, days_old in enumerate([0, 0, 400]):
        file = input_dir / f"{price}.txt"
        file.write_text(f"a,b,c,d,{price}\n")
        os.utime(file, (0, time.time() - days_old * 86400))
        ingest_feed(spark, str(input_dir), output_dir, text=True).awaitTermination()
    assert_same_rows(
        read_events(spark, output_dir).select("price"), zip([0.0, 1.0, 2.0])
    )


def test_text_ingest_writes_output_while_query_is_active(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    query = ingest_feed(
        spark, str(input_dir), output_dir, text=True, every="100 milliseconds"
    )
    try:
        for file_no in (1, 2):
            staging_file = tmp_path / "arriving"
            staging_file.write_text(
                f"(2024-01-05 03:04:05.0,CId5,Purchase,PId7,{file_no})\nPING\n"
            )
            staging_file.rename(input_dir / f"{file_no}.txt")
            deadline = time.monotonic() + 60
            while (
                read_quarantine(spark, output_dir).count() < file_no
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            query.processAllAvailable()
            assert read_events(spark, output_dir).count() == file_no and query.isActive
    finally:
        query.stop()
    durations = collect_rows(
        read_events(spark, output_dir).orderBy("price").select("processing_duration")
    )
    assert durations[0] < durations[1]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        pytest.param(views.FEED_HEALTH, streams_sql.HOURLY_HEALTH, id="health"),
        pytest.param(views.CUSTOMER_TOTALS, streams_sql.CUSTOMER_TOTALS, id="totals"),
        pytest.param(views.HOURLY_ACTIVITY, streams_sql.HOURLY_ACTIVITY, id="hours"),
        pytest.param(views.OPEN_CARTS, streams_sql.OPEN_CARTS, id="carts"),
        pytest.param(views.JSON_OVERFLOWS, streams_sql.DAILY_OVERFLOWS, id="json"),
    ],
)
def test_views_match_reference_sql_after_crash(spark, awkward_dir, tmp_path, view, sql):
    run_with_crash_recovery(spark, view.start, view.source, awkward_dir, tmp_path)
    assert_matches_sql(view.read(spark, str(tmp_path)), sql, awkward_dir)
    assert [file.parent.name for file in list_parquet_files(tmp_path)] == [
        f"batch_no={batch_no}" for batch_no in range(3)
    ]


def test_open_carts_apply_inserts_updates_and_deletes_per_batch(spark, tmp_path):
    output_dir = f"{tmp_path}/carts"

    def apply_cart_events(*events):
        """Ingest (day, event type, product ID) tuples and return the open cart items."""
        rows = [
            (
                day,
                datetime(2024, 1, day),
                "CId1",
                event_type,
                product_id,
                None,
                datetime(2024, 2, 1),
            )
            for day, event_type, product_id in events
        ]
        carts_df = streams.stream_open_carts(
            spark, append_to_table(tmp_path, SHOP_EVENTS, rows), output_dir
        )
        return dict(collect_rows(carts_df.select("product_id", "event_id")))

    assert apply_cart_events((2, "AddToCart", "a"), (3, "AddToCart", "b")) == {
        "a": 2,
        "b": 3,
    }
    assert apply_cart_events((9, "Purchase", "a"), (8, "AddToCart", "b")) == {"b": 8}
    assert apply_cart_events((5, "AddToCart", "a")) == {"b": 8}
    last_changes_df = spark.read.parquet(f"{output_dir}/changes/batch_no=2")
    assert_same_rows(last_changes_df.select("product_id", "deleted"), [("a", True)])


def test_upserts_compact_into_snapshots_and_skip_uncommitted_batches(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key string, value int", ["key"], batches_per_snapshot=3
    )
    schema = "key string, value int, deleted boolean"
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 1},
        {None: None},
        {"b": None},
        {None: 5, "c": None},
    ]
    assert table.read(spark).isEmpty()
    expected = {}
    for batch_no, batch in enumerate(batches):
        changes_df = make_df(
            spark, schema, [(key, value, value is None) for key, value in batch.items()]
        )
        for _ in range(2):
            table.upsert(changes_df, batch_no)
        expected |= batch
        assert_same_rows(
            table.read(spark), [row for row in expected.items() if row[1] is not None]
        )
    assert not any(
        "changes/batch_no=2" in file for file in table.read(spark).inputFiles()
    )

    write_table(
        make_df(spark, schema, [("a", 9, False)]), f"{tmp_path}/changes/batch_no=5"
    )
    (tmp_path / "changes/batch_no=5/_SUCCESS").unlink()
    assert_same_rows(table.read(spark), [("a", 2), (None, 5)])


def test_resent_lines_are_deduplicated(spark, data_dir):
    assert_lines_deduplicated(streams.stream_resend_dedup(spark, data_dir), data_dir)


def test_deduplication_state_is_recovered_after_crash(spark, awkward_dir, tmp_path):
    run_with_crash_recovery(
        spark, start_resend_filter, FEED_LINES, awkward_dir, tmp_path
    )
    deduped_df = read_parquet_or_empty(
        spark, str(tmp_path), "line string, line_id bigint"
    )
    assert_lines_deduplicated(deduped_df, awkward_dir)


def test_line_numbering_writes_one_partition_per_small_source_file(
    spark, awkward_dir, tmp_path
):
    numbered_df = streams.stream_gapless_numbering(spark, awkward_dir, str(tmp_path))
    assert_numbered_by_batch_then_arrival(numbered_df, awkward_dir)
    assert {file.parent.name for file in list_parquet_files(tmp_path)} == {
        f"batch_no={batch_no}" for batch_no in range(3)
    }


def test_line_numbers_have_no_gaps(spark, data_dir):
    numbered_df = streams.stream_gapless_numbering(spark, data_dir)
    num_files = len(FEED_LINES.read(spark, data_dir).inputFiles())
    assert_numbered_by_batch_then_arrival(numbered_df, data_dir, batches=num_files)


def test_three_single_line_files_produce_three_batches(spark, tmp_path):
    for line_id in (2**62, 2**62 + 1, 2**62 + 2):
        row = (line_id, 1, datetime(2024, 1, 1), None)
        data_dir = append_to_table(tmp_path / "the tables", FEED_LINES, [row])
    numbered_df = streams.stream_gapless_numbering(spark, data_dir)
    assert_numbered_by_batch_then_arrival(numbered_df, data_dir)


def test_replayed_batch_preserves_row_numbers(spark, awkward_dir, tmp_path):
    job_args = (spark, start_line_numbering, FEED_LINES, awkward_dir, tmp_path)
    schema = "line_id bigint, batch_no bigint, row_no bigint"
    with crash_after_storing(1):
        run_file_by_file(*job_args)
    rows_before_restart = collect_rows(
        read_parquet_or_empty(spark, str(tmp_path), schema)
    )
    run_file_by_file(*job_args)
    numbered_df = read_parquet_or_empty(spark, str(tmp_path), schema)
    assert_same_rows(numbered_df.filter("batch_no <= 1"), rows_before_restart)
    assert_numbered_by_batch_then_arrival(numbered_df, awkward_dir)


def test_day_table_reports_partition_stats(spark, data_dir):
    stats_df = streams.stream_day_table(spark, data_dir)
    sql = """
        SELECT ts::DATE AS event_day, count(*) AS row_count,
               count(DISTINCT event_id) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts
        FROM shop_events GROUP BY event_day"""
    assert_matches_sql(stats_df.drop("batches", "data_files"), sql, data_dir)
    counts = collect_rows(stats_df.select("batches", "data_files"))
    assert all(num_batches == num_files for num_batches, num_files in counts)
    num_source_files = len(SHOP_EVENTS.read(spark, data_dir).inputFiles())
    assert not counts or max(counts) == (num_source_files, num_source_files)


def test_day_table_has_one_file_per_day_and_batch_after_crash(
    spark, awkward_dir, tmp_path
):
    run_with_crash_recovery(spark, start_day_table, SHOP_EVENTS, awkward_dir, tmp_path)
    output_df = read_parquet_or_empty(spark, str(tmp_path), SHOP_EVENTS.schema)
    assert_same_rows(output_df, collect_rows(SHOP_EVENTS.read(spark, awkward_dir)))
    assert set(
        Counter(file.parent for file in list_parquet_files(tmp_path)).values()
    ) == {1}


def test_single_row_produces_single_batch(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12)
    append_to_table(tmp_path, SHOP_EVENTS, [(1, noon, None, None, None, None, noon)])
    data_dir = append_to_table(tmp_path, FEED_LINES, [(1, 1, noon, "a,b,c,d,1")])
    stats_df = streams.stream_day_table(spark, data_dir)
    assert_same_rows(stats_df, [(noon.date(), 1, 1, noon, noon, 1, 1)])
    latency_df = streams.stream_latency_trial(spark, data_dir).select(
        "mode", "line_count", "batches"
    )
    assert_same_rows(latency_df, [("per_record", 1, 1), ("micro_batch", 1, 1)])


def test_partially_written_batch_is_completed_on_restart(spark, awkward_dir, tmp_path):
    job_args = (spark, start_day_table, SHOP_EVENTS, awkward_dir, tmp_path)
    with stopped_at_rename(3):
        run_file_by_file(*job_args)
    assert len(list_parquet_files(tmp_path)) == 3
    run_file_by_file(*job_args)
    output_df = read_parquet_or_empty(spark, str(tmp_path), SHOP_EVENTS.schema)
    assert_same_rows(output_df, collect_rows(SHOP_EVENTS.read(spark, awkward_dir)))


def test_latency_trial_measures_all_valid_lines_in_both_modes(spark, data_dir):
    num_valid_lines = run_sql(feed_sql.VALID_EVENTS, data_dir).num_rows
    latency_rows = streams.stream_latency_trial(spark, data_dir).collect()
    num_files = len(FEED_LINES.read(spark, data_dir).inputFiles())
    expected = (
        {"per_record": num_files, "micro_batch": num_files} if num_valid_lines else {}
    )
    assert {row.mode: row.batches for row in latency_rows} == expected
    for row in latency_rows:
        assert row.line_count == num_valid_lines
        assert 0 <= row.min_ms <= row.p50_ms <= row.p99_ms <= row.max_ms
        assert row.min_ms <= row.mean_ms <= row.max_ms


def test_record_ingest_emits_rows_before_batch_completes(spark, tmp_path):
    lines = [(n, 1, datetime(2024, 1, 1), f"a,b,c,d,{n}") for n in range(5)]
    stream_df = FEED_LINES.stream(spark, append_to_table(tmp_path, FEED_LINES, lines))

    def process_row(row):
        if row.price == 3:
            raise RuntimeError("a crash made up for the test")
        (tmp_path / f"delivered-{row.line_id}").touch()

    with pytest.raises(StreamingQueryException):
        start_record_ingest(
            stream_df, f"{tmp_path}/job", process_row
        ).awaitTermination()
    assert sorted(file.name[-1] for file in tmp_path.glob("delivered-*")) == [
        "0",
        "1",
        "2",
    ]


def test_text_line_numbers_are_stable_across_file_splits_and_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    expected = []
    input_dir.mkdir()
    for name, count in {
        "é 1+1%.txt": 3000,
        "b.txt": 700,
        "c.txt": 1,
        "empty.txt": 0,
    }.items():
        lines = [
            f"a,b,c,d,{line_no}" if line_no % 3 else ""
            for line_no in range(1, count + 1)
        ]
        (input_dir / name).write_text("".join(f"{line}\n" for line in lines))
        for line_no, line in enumerate(lines, start=1):
            expected.append(
                (name, line_no, float(line_no), None)
                if line
                else (name, line_no, None, "")
            )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with crash_after_storing(0):
            ingest_feed(
                spark, str(input_dir), output_dir, text=True, files_per_batch=2
            ).awaitTermination()
        ingest_feed(spark, str(input_dir), output_dir, text=True).awaitTermination()
    lineage_df = trace_lines(spark, output_dir).select(
        "file_name", "line_no", "price", "bad_line"
    )
    assert_same_rows(lineage_df, expected)
