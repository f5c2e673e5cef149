"""Tests for prefix filtering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from clickyard.llm.prefix_filter import build_prefix_buckets
from tests.helpers import make_df


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_pairs_share_a_bucket(spark, threshold):
    rng, sets = random.Random(8), [set()]
    for group in range(1, 100):
        group_elements = range(100 * group, 100 * group + rng.randint(0, 20))
        sets += [
            {x for x in (*range(10), *group_elements) if rng.random() < 0.93}
            for _ in range(4)
        ]
    df = make_df(
        spark, "id bigint, elements array<bigint>", [*enumerate(map(list, sets))]
    )
    rows_by_id = {
        row.id: row for row in build_prefix_buckets(df, threshold, 5).collect()
    }

    similar_pairs = [
        (rows_by_id[left_id], rows_by_id[right_id])
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    assert {a.stays and b.stays for a, b in similar_pairs} == {True, False}
    assert all(
        (a.stays and b.stays) or set(a.finer) & set(b.finer) for a, b in similar_pairs
    )
    assert (
        max(
            Counter(
                bucket for row in rows_by_id.values() for bucket in row.finer
            ).values()
        )
        <= 5
    )
