"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from clickyard.llm.embedding_dedup import choose_lsh_params, find_embedding_duplicates
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import brute_force_clusters

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vector(vector: list | None) -> list | None:
    if vector and None not in vector and 0 < math.hypot(*vector) < math.inf:
        return [x / math.hypot(*vector) for x in vector]
    return None


def are_close(one: tuple, other: tuple) -> bool:
    (a, label), (b, other_label) = one, other
    comparable = a and b and len(a) == len(b) and label == other_label is not None
    return bool(comparable) and np.dot(a, b) >= 0.98


@pytest.mark.parametrize("block_size", [9, 1024])
def test_clusters_and_degrees_match_brute_force(spark, clashing_columns, block_size):
    rng = np.random.default_rng(5)
    centroid = rng.standard_normal(24)
    cluster = centroid + rng.standard_normal((90, 24)) * rng.uniform(
        0.02, 0.25, (90, 1)
    )
    arc_vectors = [[math.cos(step * 0.15), math.sin(step * 0.15)] for step in range(20)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 0.0],
        [math.inf, 1.0],
        [math.nan, 1.0],
    ]
    extreme_vectors = [[1e300, 2e300, 0.0], [1e-310, 2e-310, 0.0]]
    vectors = [
        *cluster.tolist(),
        *[centroid.tolist()] * 20,
        *rng.standard_normal((60, 24)).tolist(),
    ]
    labelled = [(vector, [1, 1, 1, 2, None][n % 5]) for n, vector in enumerate(vectors)]
    labelled += [
        (vector, 1)
        for vector in (
            *arc_vectors,
            *invalid_vectors,
            *invalid_vectors,
            *extreme_vectors,
        )
    ]
    rows = [
        (vec_id, *value)
        for vec_id, value in zip(rng.permutation(1000).tolist(), labelled)
    ]

    embeddings_df = make_df(spark, SCHEMA, [*rows, rows[0], (None, *rows[1][1:])])
    embeddings_df = embeddings_df.withColumns(clashing_columns)
    clusters_df = find_embedding_duplicates(
        embeddings_df, within="label", block_size=block_size
    )
    expected = brute_force_clusters(
        {k: (normalize_vector(v), label) for k, v, label in rows}, are_close
    )
    assert_same_rows(
        clusters_df,
        [(vec_id, degree, root, vec_id == root) for vec_id, root, degree in expected],
    )


@pytest.mark.parametrize("rows", [0, 10**3, 10**7, 10**11])
def test_lsh_params_meet_target_recall_at_any_row_count(rows):
    lsh_params = choose_lsh_params(rows, 0.98, 0.9999, 128)
    assert (
        lsh_params.recall(0.98) >= 0.9999
        and lsh_params.tables <= 128
        and 2**lsh_params.bits > rows
    )
