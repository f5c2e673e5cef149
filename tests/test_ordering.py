"""Tests that row numbering and running aggregates match a single-partition window."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickyard.functions.numbers import interval_index
from clickyard.operators.id_ranges import find_id_gaps
from clickyard.operators.ordering import compute_range_bounds, with_row_number
from clickyard.operators.percentiles import exact_percentiles
from clickyard.operators.running import (
    running_row_number,
    previous_value,
    running_max,
    running_sum,
    with_running_values,
)
from clickyard.plans import numbering
from clickyard.session import session_settings
from clickyard.sources.tables import ID_RECORDS
from tests.awkward import GREATEST, LEAST, NAN, DST_GAP_TIMESTAMP
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_rows


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [[], ["key"], ["key", "odd"]])
@pytest.mark.parametrize(("count", "ranges"), [(1, 8), (5, 8), (600, 8), (600, 40)])
def test_running_values_match_native_window_functions(spark, by, count, ranges):
    rng = random.Random(count)
    keys = [None, None, "", "hot", "hot", "hot", "hot", "rare", "z"]
    df = make_df(
        spark,
        "n bigint, key string, odd boolean, at int, amount bigint, level double",
        [
            (
                n,
                rng.choice(keys),
                n % 2 == 1,
                at := rng.choice([None, 1, 1, 1, 2, 3]),
                None if at in (None, 2) else rng.randint(-9, 9),
                NAN if n == 77 else rng.choice([None, rng.random()]),
            )
            for n in range(count)
        ],
    )
    running_values = {
        "place": running_row_number(),
        "total": running_sum("amount"),
        "peak": running_max("level"),
        "before": previous_value("amount"),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        result_df = with_running_values(df, ["at", "n"], running_values, by)
    window = Window.partitionBy(*by).orderBy("at", "n")
    native_exprs = (F.row_number(), F.sum("amount"), F.max("level"), F.lag("amount"))
    assert_same_rows(
        result_df,
        collect_rows(df.select("*", *(expr.over(window) for expr in native_exprs))),
    )


@pytest.mark.parametrize("partitions", [1, 3, 10])
def test_row_numbers_are_independent_of_input_partitioning(spark, partitions):
    numbered_df = with_row_number(
        spark.range(999, -1, -1, partitions), ["id"], start=2**40
    )
    assert_same_rows(numbered_df, [(n, 2**40 + n) for n in range(1000)])


def test_tied_rows_get_unique_numbers_without_partition_skew(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(F.lit("same").alias("key"))
    numbered_df = with_row_number(duplicates_df, ["key"])
    assert_same_rows(numbered_df, [("same", n) for n in range(1, 8001)])
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(8000).withColumn("key", F.greatest("id", F.lit(7000)))
    assert (
        get_max_partition_fraction(
            with_running_values(df, ["id"], {"place": running_row_number()}, ["key"])
        )
        < 0.3
    )


def test_nan_keys_form_one_group_across_range_partitions(spark):
    df = spark.range(200).withColumn("key", F.lit(NAN))
    numbered_df = with_running_values(
        df, ["id"], {"place": running_row_number()}, ["key"]
    )
    assert_same_rows(numbered_df, [(n, NAN, n + 1) for n in range(200)])


def test_extra_columns_pass_through_regardless_of_name_or_type(spark):
    extra_cols = {"_id": F.lit("kept"), "a.b": F.create_map(F.lit("k"), F.array("id"))}
    df = spark.range(20).withColumns(extra_cols)
    expected = [(n, "kept", [("k", [n])], n + 1) for n in range(20)]
    assert_same_rows(with_row_number(df, ["id"]), expected)
    assert_same_rows(
        with_running_values(df, ["id"], {"place": running_row_number()}), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        numbering.global_row_number,
        numbering.monotonic_row_ids,
        numbering.slice_row_number,
        numbering.event_time_sequence,
        numbering.customer_event_sequence,
        numbering.running_purchase_total,
    ],
)
def test_numbering_jobs_keep_rows_distributed_across_partitions(spark, shop_dir, job):
    result_df = job(spark, shop_dir)
    assert "SinglePartition" not in get_physical_plan(result_df)
    assert get_max_partition_fraction(result_df) < 0.3


def test_monotonic_ids_follow_source_id_order_and_are_stable_across_actions(
    spark, data_dir
):
    result_df = numbering.monotonic_row_ids(spark, data_dir)
    id_pairs = sorted(collect_rows(result_df))
    row_ids = [row_id for _, row_id in id_pairs]
    assert row_ids == sorted(set(row_ids)) and all(row_id >= 0 for row_id in row_ids)
    assert_same_rows(
        ID_RECORDS.read(spark, data_dir).select("id"),
        [(source_id,) for source_id, _ in id_pairs],
    )
    assert sorted(collect_rows(result_df)) == id_pairs


def test_row_numbers_are_correct_after_input_task_retries(spark):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")

    flaky_df = spark.range(0, 400, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint")
    assert_same_rows(
        with_row_number(flaky_df, ["id"]), [(n, n + 1) for n in range(400)]
    )


@pytest.mark.parametrize("count", [1, 3, 10, 57])
def test_range_bounds_split_any_row_count_evenly(spark, count):
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(microseconds=n * n) for n in range(count)
    ]
    df = make_df(spark, "ts timestamp_ntz", zip(reversed(timestamps)))
    bucketed_df = df.select(
        "ts", interval_index(F.col("ts"), compute_range_bounds(df, "ts", 10))
    )
    assert_same_rows(
        bucketed_df, [(ts, 10 * i // count) for i, ts in enumerate(timestamps)]
    )


@pytest.mark.parametrize("density", [0.01, 0.5, 0.99])
def test_finds_gaps_in_sparse_and_dense_ids(spark, density):
    rng = random.Random(5)
    candidate_ids = [
        *range(LEAST, LEAST + 200),
        *range(-900, 900),
        *range(GREATEST - 200, GREATEST + 1),
    ]
    ids = [n for n in candidate_ids if rng.random() < density]
    id_pairs = enumerate(pairwise(ids), start=1)
    expected = [
        (low + 1, high - 1, rank) for rank, (low, high) in id_pairs if high > low + 1
    ]
    assert_same_rows(find_id_gaps(make_df(spark, "id bigint", zip(ids))), expected)


def test_exact_percentiles_with_skewed_group_sizes(spark):
    rng = random.Random(3)
    groups = {
        None: [5],
        "few": [3, 1, 2],
        "tied": [rng.randrange(9) for _ in range(731)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = []
    for key, values in groups.items():
        for percent in range(1, 101):
            rank = -(-percent * len(values) // 100)
            value = sorted(values)[rank - 1]
            expected.append(
                (key, percent, rank, value, sum(other <= value for other in values))
            )
    result_df = exact_percentiles(
        make_df(spark, "key string, value int", rows), "value", ["key"]
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_datetimes_after_year_9999_propagate_across_range_partitions(spark, kind):
    day = F.date_add(
        F.make_date(F.lit(10001), F.lit(1), F.lit(1)), F.col("id").cast("int")
    )
    df = spark.range(200).withColumn("ts", day.cast(kind))
    running_df = with_running_values(
        df, ["ts"], {"before": previous_value("ts"), "most": running_max("ts")}
    )
    gaps_df = running_df.select(
        "id", F.date_diff("ts", "before"), F.col("most") == F.col("ts")
    )
    assert_same_rows(gaps_df, [(n, 1 if n else None, True) for n in range(200)])
