"""Tests for connected components and the underlying salted join."""

import random

import numpy as np
from pyspark.sql import functions as F

from clickyard.llm.components import connected_components, find_local_roots
from clickyard.llm.groups import GROUP_SIZE, salted_join
from clickyard.session import session_settings
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import reference_connected_components


def make_edge_case_graph() -> list[tuple[int, int]]:
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    path_edges = [(n, n + 1) for n in range(60)]
    max_centered_star_edges = [(299, n) for n in range(200, 299)]
    sparse_edges = [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)
    ]
    edges = [
        *path_edges,
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *max_centered_star_edges,
        *sparse_edges,
        (99, 99),
    ]
    return edges * 2


def test_maps_nodes_to_minimum_id_in_component(spark):
    roots = reference_connected_components(range(500), make_edge_case_graph())
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", make_edge_case_graph())
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_local_roots_match_reference():
    expected = list(
        reference_connected_components(range(500), make_edge_case_graph()).values()
    )
    assert (
        find_local_roots(500, *np.array(make_edge_case_graph()).T).tolist() == expected
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn("key", F.col("id") % 2 * F.col("id"))
    group_sizes_df = skewed_df.groupBy("key").agg(F.count("*").alias(GROUP_SIZE))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, group_sizes_df, "key", "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
