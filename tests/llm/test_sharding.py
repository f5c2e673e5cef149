"""Tests for jump consistent hashing, slot assignment and shard writes."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickyard.llm.sharding import (
    jump_hash,
    get_rows_to_reshard,
    compute_shard_id,
    with_shards,
    write_shards,
)
from clickyard.session import session_settings
from tests.helpers import (
    assert_count_near,
    assert_same_rows,
    make_df,
    list_parquet_files,
    get_physical_plan,
    collect_rows,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_gapless(shard_slots: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    keys = [*range(-200, 200), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(k, shards) for k in keys
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shards():
    keys = np.arange(100_000)
    before = jump_hash(keys, 8)
    after = jump_hash(keys, 10)
    assert set(after[before != after]) == {8, 9}
    for size in np.bincount(after):
        assert_count_near(size, 10_000)


def test_slots_are_gapless_and_independent_of_partitioning(spark):
    docs = spark.range(3000).toDF("doc_id")
    sharded_df = with_shards(docs, 8)
    assert "SinglePartition" not in get_physical_plan(sharded_df)
    rows = collect_rows(sharded_df)
    assert_gapless([row[1:] for row in rows])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        assert_same_rows(with_shards(docs.repartition(5), 8), rows)
    moved_rows = [
        (n, reference_jump_hash(n, 9))
        for n in range(3000)
        if reference_jump_hash(n, 9) == 8
    ]
    assert_same_rows(get_rows_to_reshard(sharded_df.drop("slot"), 8, 9), moved_rows)


def test_sharding_preserves_data_with_null_duplicate_and_string_keys(
    spark, clashing_columns
):
    rows = [
        (None, None),
        (None, None),
        ("", 1),
        *(("hot", n // 2) for n in range(60)),
        ("é", 2),
    ]
    docs = make_df(spark, "source string, doc_id bigint", rows).withColumns(
        clashing_columns
    )
    sharded_df = with_shards(docs.withColumn("slot", F.lit("old")), 4, key="source")
    assert_same_rows(sharded_df.drop("shard", "slot"), collect_rows(docs))
    assert_gapless(collect_rows(sharded_df.select("shard", "slot")))
    assert sharded_df.select("source", "shard").distinct().count() == 4
    with pytest.raises(ValueError, match="positive"):
        compute_shard_id(docs, "source", 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        with_shards(spark.range(500).toDF("doc_id"), 2), f"{tmp_path}/out", 100
    )
    files = list_parquet_files(tmp_path / "out/shard=1")
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(jump_hash(np.arange(500), 2).sum()))
