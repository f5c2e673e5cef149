"""Tests that parallel bin packing matches a sequential next-fit reference implementation."""

import random

import pytest

from clickyard.operators import packing
from clickyard.operators.packing import pack_bins_in_order
from tests.helpers import assert_same_rows, make_df

CAPACITY = 100


def pack_sequentially(sizes: list[int]) -> list[tuple]:
    """Return (bin number, bin item count, bin size) for each item, using next-fit packing."""
    bins = [[]]
    for size in sizes:
        if sum(bins[-1]) + size > CAPACITY:
            bins.append([])
        bins[-1].append(size)
    return [
        (bin_no, len(items), sum(items))
        for bin_no, items in enumerate(bins, start=1)
        for _ in items
    ]


@pytest.mark.parametrize("piece_items", [1, 7, 64, 10_000])
def test_matches_sequential_packing_for_any_chunk_size(spark, piece_items):
    rng = random.Random(piece_items)
    sizes_by_key = {
        "mixed": [
            rng.choice([0, 0, 1, 50, 100, rng.randint(0, 100)]) for _ in range(400)
        ],
        "equal": [33] * 300,
        "tiny": [rng.randint(0, 1) for _ in range(500)],
        "zeros": [0] * 70,
        "exact": [0, 100, 0, 0, 50, 50, 0, 1],
        "": [5],
    }
    items = [
        (key, n, size)
        for key, sizes in sizes_by_key.items()
        for n, size in enumerate(sizes)
    ]
    expected_bins = [
        bin_info
        for sizes in sizes_by_key.values()
        for bin_info in pack_sequentially(sizes)
    ]
    unordered_df = make_df(
        spark, "key string, n int, size bigint", rng.sample(items, len(items))
    )
    packed_df = pack_bins_in_order(
        unordered_df, "key", "n", "size", CAPACITY, piece_items
    )
    assert_same_rows(
        packed_df, [(*item, *bin_info) for item, bin_info in zip(items, expected_bins)]
    )


def test_small_items_do_not_create_groups_exceeding_chunk_size(spark, monkeypatch):
    original_shortcuts = packing._shortcuts

    def enforce_chunk_limit(chunk, capacity):
        if len(chunk) > 10:
            raise MemoryError(f"a group of {len(chunk)} items")
        return original_shortcuts(chunk, capacity)

    monkeypatch.setattr(packing, "_shortcuts", enforce_chunk_limit)
    items = [("tiny", n, 1) for n in range(700)]
    items_df = make_df(spark, "key string, n int, size bigint", items)
    packed_df = pack_bins_in_order(
        items_df, "key", "n", "size", CAPACITY, piece_items=10
    )
    assert_same_rows(
        packed_df, [(*item, item[1] // 100 + 1, 100, 100) for item in items]
    )


def test_single_bin_groups_bypass_python_udf(spark, monkeypatch):
    def fail_on_any_batch(batches):
        for batch in batches:
            yield batch.take([len(batch)])

    monkeypatch.setattr(packing, "_take_steps", fail_on_any_batch)
    items = [
        (key, n, size) for key, size in [("long", 0), ("full", 2)] for n in range(50)
    ]
    items_df = make_df(spark, "key string, n int, size bigint", items)
    packed_df = pack_bins_in_order(
        items_df, "key", "n", "size", CAPACITY, piece_items=7
    )
    assert_same_rows(packed_df, [(*item, 1, 50, 50 * item[2]) for item in items])
