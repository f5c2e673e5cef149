"""Connected components: a distributed version, and a local one for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.groups import GROUP_SIZE, salted_join
from clickyard.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` of a two-column edge table to its component's smallest node, the ``root``.

    Roots have no row of their own. Each iteration makes a node's smallest neighbour its parent,
    redirects its parent edge to the grandparent, and moves other edges to their endpoints' parents.
    This halves paths without adding edges, and repeats until every component is a star. Each step
    is materialized to truncate lineage, so losing an executor recomputes at most one step.
    """
    edges_df = _canonicalize_edges(edges_df.toDF("one", "other"))
    while True:
        junctions_df = _find_junction_nodes(edges_df)
        if junctions_df.filter(F.col("parent") < F.col("node")).isEmpty():
            return edges_df.toDF("node", "root")
        joined_df = edges_df
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents_df = junctions_df.withColumnsRenamed(
                {"node": endpoint, "parent": f"above_{endpoint}"}
            )
            joined_df = salted_join(
                joined_df, parents_df, endpoint, other_endpoint, "left"
            ).drop(GROUP_SIZE)
        is_parent_edge = F.col("above_high").isNull() | (
            F.col("above_high") == F.col("low")
        )
        edges_df = _canonicalize_edges(
            joined_df.select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("above_high"))
                .alias("one"),
                F.coalesce("above_low", "low").alias("other"),
            )
        )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left, right = np.sort(
            [roots[left[roots_differ]], roots[right[roots_differ]]], axis=0
        )
        np.minimum.at(roots, right, left)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return materialize(
        edges_df.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def _find_junction_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with degree above 1 and their parents. In a star forest, these are all roots."""
    by_node = edges_df.select(
        F.explode(F.array("high", "low")).alias("node"), "low"
    ).groupBy("node")
    degrees_df = by_node.agg(
        F.min("low").alias("parent"), F.count("*").alias(GROUP_SIZE)
    )
    return materialize(degrees_df.filter(F.col(GROUP_SIZE) > 1))
