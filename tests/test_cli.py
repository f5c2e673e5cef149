"""End-to-end CLI tests, from argument parsing to output files."""

import pytest
from pyspark.sql import functions as F

from clickyard.cli import discover_jobs, main
from clickyard.plans.streams_sql import HOURLY_HEALTH
from clickyard.sinks.layout import write_table
from clickyard.sources.tables import FEED_LINES, SHOP_EVENTS
from clickyard.streaming.ingest import read_events
from clickyard.streaming.views import FEED_HEALTH
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(
        discover_jobs()
    ) and "global_row_number" in discover_jobs()
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_and_result(spark, awkward_dir, tmp_path):
    path_args = ["--output", f"{tmp_path}/buckets", "--result", f"{tmp_path}/report"]
    main(["run", "bucket_partitioned_write", awkward_dir, *path_args], spark)
    assert len(list_parquet_files(tmp_path / "buckets")) == 20
    assert spark.read.parquet(f"{tmp_path}/report").count() == 20


def test_run_shows_the_result_by_default(spark, awkward_dir, capsys):
    main(["run", "id_gap_ranges", awkward_dir], spark)
    assert "gap_start" in capsys.readouterr().out


def test_run_rejects_output_option_for_read_only_job(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "id_gap_ranges", awkward_dir, "--output", str(tmp_path)], spark)


def test_generated_feed_can_be_ingested_and_shown(spark, tmp_path, capsys):
    date_args = ["--start", "2025-06-01", "--end", "2025-06-02"]
    main(
        [
            "generate",
            f"{tmp_path}/feed",
            "--count",
            "300",
            "--max-price",
            "5",
            *date_args,
        ],
        spark,
    )
    main(
        ["ingest", f"{tmp_path}/feed", f"{tmp_path}/events", "--text", "--show", "3"],
        spark,
    )
    assert capsys.readouterr().out.count("|CId") == 3
    events = read_events(spark, f"{tmp_path}/events")
    assert events.filter("price < 5 AND year(ts) = 2025").count() == 300


def test_view_refreshes_from_source(spark, awkward_dir, tmp_path, capsys):
    main(["view", "feed_health", FEED_LINES.path(awkward_dir), str(tmp_path)], spark)
    assert "good_lines" in capsys.readouterr().out
    assert_matches_sql(
        FEED_HEALTH.read(spark, str(tmp_path)), HOURLY_HEALTH, awkward_dir
    )


def test_files_are_counted_and_compacted(spark, tmp_path, capsys):
    table_path = f"{tmp_path}/table"
    write_table(
        spark.range(0, 40, 1, 4).withColumn("key", F.col("id") % 2), table_path, ["key"]
    )
    main(["files", table_path, "--listing", f"{tmp_path}/listing"], spark)
    file_count = sum(path.is_file() for path in (tmp_path / "table").rglob("*"))
    assert file_count > 8 and f"|{table_path}|{file_count} " in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/listing").count() == file_count
    main(["compact", table_path, "key"], spark)
    assert len(list_parquet_files(table_path)) == 2


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    table_path = f"{tmp_path}/table"
    for _ in range(2):
        main(["merge", SHOP_EVENTS.path(awkward_dir), table_path], spark)
    events = SHOP_EVENTS.read(spark, awkward_dir).distinct()
    assert_same_rows(
        spark.read.parquet(table_path).drop("event_day"), collect_rows(events)
    )
