"""Tests that the lookup join returns the same rows whether or not the lookup table is broadcast."""

import pytest
from pyspark.sql import functions as F

from clickyard.operators import lookup
from clickyard.operators.lookup import join_lookup, split_by_hot_keys
from clickyard.plans import (
    feed,
    feed_sql,
    layout,
    layout_sql,
    numbering,
    numbering_sql,
    runs,
    runs_sql,
)
from clickyard.session import session_settings
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_join_handles_null_unmatched_and_hot_keys(spark, broadcast_bytes):
    keys = [None, "unknown", *["hot"] * 50, *(f"k{n}" for n in range(30))]
    lookup_values = {
        None: -1,
        "hot": 0,
        "unused": 99,
        **{f"k{n}": n for n in range(30)},
    }
    joined_df = join_lookup(
        make_df(spark, "n int, key string", enumerate(keys)),
        make_df(spark, "key string, fact int", lookup_values.items()),
        ["key"],
        broadcast_bytes,
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert_same_rows(
        joined_df, [(n, key, lookup_values.get(key)) for n, key in enumerate(keys)]
    )


def test_only_frequent_keys_are_classified_as_hot(spark):
    hot_keys = [None] * 300 + ["hot"] * 300
    rare_keys = [f"k{n % 100}" for n in range(400)]
    hot_df, rare_df = split_by_hot_keys(
        make_df(spark, "key string", zip(hot_keys + rare_keys)), ["key"]
    )
    assert_same_rows(hot_df, zip(hot_keys))
    assert_same_rows(rare_df, zip(rare_keys))


def test_lookup_with_few_large_rows_is_not_fully_broadcast(spark):
    lookup_df = spark.range(20).withColumn("text", F.repeat(F.lit("x"), 100_000))
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(spark.range(99), lookup_df, ["id"], 1 << 20)
    )


def test_hot_key_does_not_skew_partitions_when_lookup_exceeds_broadcast_threshold(
    spark,
):
    skewed_df = spark.range(0, 8000, 1, 8).select(
        F.greatest("id", F.lit(6000)).alias("id")
    )
    joined_df = join_lookup(
        skewed_df, spark.range(8000).withColumn("fact", F.lit(1)), ["id"], 0
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.sum("fact")).collect()
        )
    assert max(size for _, size in partition_sizes) <= 1000


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.feed_strict_gate, feed_sql.CONNECTION_PROGRESS),
        (numbering.slice_row_number, numbering_sql.SLICE_ROW_NUMBERS),
        (numbering.event_time_sequence, numbering_sql.TIME_SEQUENCE),
        (layout.skew_capped_write, layout_sql.CAPPED_EVENT_GROUPS),
        (runs.run_delivery_audit, runs_sql.RUN_DELIVERIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_with_zero_broadcast_threshold(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
