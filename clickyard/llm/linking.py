"""Distributed similarity self-join that turns hash buckets into link counts and clusters.

The caller supplies the bucketing and the exact comparison. No table of pairs is ever materialized,
and bucket sizes are not capped:

1. Identical values are deduplicated to a single *representative*.
2. Representatives that share a bucket are *candidates*. Each is assigned to the *cell* of the
   minimum id in its largest buckets, which colocates most similar values. If the caller provides a
   lossless refinement, *oversized* buckets are first replaced with finer ones.
3. A cell too large for one task is split into *blocks*, after separating out its *core*: the values
   within half the distance threshold of a central pivot. By the triangle inequality, these are all
   linked to each other and need no pairwise comparison.
4. A *tile* is a pair of blocks. Each candidate is routed to the tiles that pair its block with the
   cells it shares a bucket with. Two values are therefore compared in exactly one tile, however
   many buckets they share, and most values are sent to only one tile.
5. A task compares a tile's values as a matrix and emits one row per value, with its link count and
   the minimum id reachable within the tile. Connected components then merges these local results.

Exact and very close duplicates take linear time, regardless of their number. Counting links in a
large group of less similar values takes one comparison per pair, spread over size-bounded tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.components import connected_components, find_local_roots
from clickyard.llm.groups import GROUP_SIZE, salted_join
from clickyard.session import get_parallelism
from clickyard.workspace import materialize

SKETCH_TYPE = "struct<buckets: array<bigint>, weight: double>"
# Add to the threshold of a ``halfway`` comparison so rounding errors cannot create false links.
ROUNDING_MARGIN = 1e-9

# Compares the values selected by two index arrays pairwise and returns a boolean matrix.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Hashing and comparison strategy for the ``value`` column.

    ``sketch`` computes a value's buckets and weight (1 for a value of typical size). A value with
    no buckets is never linked, even to its exact duplicates. ``linked`` tests whether values are
    within the distance threshold under some metric, and ``halfway`` tests against half of it.

    ``refine`` takes the ``id`` and ``value`` of all rows in oversized buckets and returns ``id``,
    ``finer`` and ``stays``. Any two linked values must either both have ``stays`` set or share a
    ``finer`` bucket.
    """

    sketch: Column
    linked: Comparison
    halfway: Comparison
    refine: Callable[[DataFrame], DataFrame] | None = None


def link_similar(
    values_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``root`` for a DataFrame with ``id`` and ``value`` columns.

    ``block_size`` is the approximate maximum total weight per block. Rows with a null id are
    dropped. Rows with the same id are deduplicated, keeping the value with the smallest hash.
    """
    fingerprint = F.struct(
        F.xxhash64("value").alias("first"),
        F.xxhash64(F.lit(1), "value").alias("second"),
    )
    values_df = values_df.filter(F.col("id").isNotNull()).withColumn(
        "fingerprint", fingerprint
    )
    sketches_df = materialize(
        values_df.select("id", "fingerprint", similarity.sketch.alias("sketch"))
        .groupBy("id")
        .agg(F.min(F.struct("fingerprint", "sketch")).alias("chosen"))
        .select("id", "chosen.fingerprint", "chosen.sketch.*")
    )
    representatives_df = materialize(
        sketches_df.filter(F.size("buckets") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("weight").alias("weight"),
            F.first("buckets").alias("buckets"),
        )
    )
    candidates_df = _with_values(
        _find_candidates(representatives_df, block_size), values_df
    )
    refined_df = _refine_oversized_buckets(candidates_df, similarity, block_size)
    assigned_df, core_links_df = _assign_cells(
        refined_df, similarity.halfway, block_size
    )
    routed_df = _with_partner_cells(assigned_df).join(
        candidates_df.select("id", "value"), "id"
    )
    tile_links_df = _verify_candidates(routed_df, similarity.linked)
    clusters_df = _build_clusters(
        representatives_df, materialize(tile_links_df.union(core_links_df))
    )
    return salted_join(sketches_df, clusters_df, "fingerprint", "id", "left").select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("root", "id").alias("root"),
    )


def _find_candidates(representatives_df: DataFrame, block_size: int) -> DataFrame:
    """Return the representatives that have ``shared`` buckets, with their cell's ``anchor`` id.

    Buckets with more than ``block_size`` representatives are also listed in ``crowded``.
    """
    entries_df = representatives_df.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets_df = materialize(
        entries_df.groupBy("bucket")
        .agg(F.min("id").alias("anchor"), F.count("*").alias(GROUP_SIZE))
        .filter(F.col(GROUP_SIZE) > 1)
    )
    large_buckets = F.filter(
        "met", lambda bucket: 2 * bucket[GROUP_SIZE] >= F.col("largest")
    )
    oversized_buckets = F.filter("met", lambda bucket: bucket[GROUP_SIZE] > block_size)
    return (
        salted_join(entries_df, shared_buckets_df, "bucket", "id")
        .groupBy("id")
        .agg(
            F.collect_list(F.struct(*shared_buckets_df.columns)).alias("met"),
            F.max(GROUP_SIZE).alias("largest"),
            F.sum(GROUP_SIZE).alias("centrality"),
        )
        .withColumns(
            {
                "shared": F.col("met.bucket"),
                "anchor": F.array_min(large_buckets["anchor"]),
            }
        )
        .withColumn("crowded", oversized_buckets["bucket"])
        .join(representatives_df, "id")
        .drop("met", "largest", "buckets")
    )


def _with_values(candidates_df: DataFrame, values_df: DataFrame) -> DataFrame:
    # Never broadcast the candidates, which grow with the corpus. A hash join avoids sorting values.
    join_keys = ["id", "fingerprint"]
    return materialize(
        values_df.join(candidates_df.hint("shuffle_hash"), join_keys).dropDuplicates(
            join_keys
        )
    )


def _refine_oversized_buckets(
    candidates_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Move values out of oversized buckets where possible, then recompute candidates and cells."""
    oversized_df = candidates_df.filter(F.size("crowded") > 0).select("id", "value")
    if similarity.refine is None or oversized_df.isEmpty():
        return candidates_df
    refined_df = materialize(similarity.refine(oversized_df))
    if refined_df.filter(~F.col("stays")).isEmpty():
        return candidates_df
    retained_buckets = F.when(F.col("stays"), F.col("shared")).otherwise(
        F.array_except("shared", "crowded")
    )
    buckets = F.concat(retained_buckets, F.coalesce("finer", F.array())).alias(
        "buckets"
    )
    rebucketed_df = candidates_df.join(refined_df, "id", "left").select(
        "id", "copies", "weight", buckets
    )
    remaining_df = materialize(_find_candidates(materialize(rebucketed_df), block_size))
    return candidates_df.select("id", "value").join(
        remaining_df.hint("shuffle_hash"), "id"
    )


def _assign_cells(
    candidates_df: DataFrame, halfway: Comparison, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their ``cell`` (key and block count), and the links within cores."""
    size_aggs = F.ceil(F.sum("weight") / block_size).alias("blocks"), F.count(
        "*"
    ).alias(GROUP_SIZE)
    pivot = F.max(F.struct("centrality", "copies", "id"))["id"].alias("pivot")
    oversized_cells_df = materialize(
        candidates_df.groupBy("anchor").agg(*size_aggs, pivot).filter("blocks > 1")
    )
    cell_key = F.xxhash64("anchor", "in_core").alias("key")
    default_blocks = F.lit(1).cast("bigint")
    if oversized_cells_df.isEmpty():
        assigned_df = candidates_df.drop("value").withColumn("in_core", F.lit(False))
        empty_links_df = candidates_df.select("id", "id", "copies").limit(0)
        return (
            assigned_df.withColumn(
                "cell", F.struct(cell_key, default_blocks.alias("blocks"))
            ),
            empty_links_df,
        )

    flagged_df = candidates_df.join(
        _find_cores(candidates_df, oversized_cells_df, halfway), "id", "left"
    ).select("*", cell_key)
    member_aggs = F.min("id").alias("first"), F.sum("copies").alias("members")
    cells_df = flagged_df.groupBy("key", "in_core").agg(*size_aggs, *member_aggs)
    core_or_split_df = materialize(
        cells_df.filter("in_core OR blocks > 1").drop("in_core")
    )
    cell = F.struct("key", F.coalesce("blocks", default_blocks).alias("blocks")).alias(
        "cell"
    )
    assigned_df = materialize(
        salted_join(flagged_df, core_or_split_df, "key", "id", "left").select(
            "id", "copies", "shared", cell, "in_core", "first", "members"
        )
    )
    return assigned_df, assigned_df.filter("in_core").selectExpr(
        "id", "first", "members - copies"
    )


def _find_cores(
    candidates_df: DataFrame, oversized_cells_df: DataFrame, halfway: Comparison
) -> DataFrame:
    """Return the ids in oversized cells within half the distance threshold of their cell's pivot."""

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        pivot_indices = np.flatnonzero(block["is_pivot"])
        all_indices = np.arange(len(block))
        return block.select(["id"]).filter(
            halfway(_get_value_array(block), pivot_indices, all_indices)[0]
        )

    is_pivot = F.col("id") == F.col("pivot")
    n_blocks = F.col("blocks")
    target_blocks = F.when(is_pivot, _all_block_ids(n_blocks)).otherwise(
        F.array(_block_id(n_blocks))
    )
    blocks_df = salted_join(candidates_df, oversized_cells_df, "anchor", "id").select(
        "id",
        "value",
        "anchor",
        is_pivot.alias("is_pivot"),
        F.explode(target_blocks).alias("block"),
    )
    core_ids_df = _apply_by_group(
        blocks_df, ["anchor", "block"], filter_near_pivot, blocks_df.select("id")
    )
    return materialize(core_ids_df.distinct()).withColumn("in_core", F.lit(True))


def _with_partner_cells(assigned_df: DataFrame) -> DataFrame:
    """Add ``partners``: the cells a candidate shares a bucket with, excluding its own core."""
    entries_df = assigned_df.select(
        "id", "cell", F.explode("shared").alias("shared_bucket")
    )
    cross_cell_buckets_df = materialize(
        entries_df.groupBy("shared_bucket")
        .agg(
            F.array_sort(F.collect_set("cell")).alias("cells"),
            F.count("*").alias(GROUP_SIZE),
        )
        .filter(F.size("cells") > 1)
    )
    partners_df = (
        salted_join(
            entries_df.drop("cell"), cross_cell_buckets_df, "shared_bucket", "id"
        )
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_set("cells"))).alias("partners"))
    )
    own_core = F.array(F.when(F.col("in_core"), F.col("cell")))
    partners = F.array_except(F.coalesce("partners", F.array("cell")), own_core)
    return assigned_df.join(partners_df, "id", "left").withColumn("partners", partners)


def _verify_candidates(routed_df: DataFrame, compare: Comparison) -> DataFrame:
    """Compare candidates, returning ``id``, ``root`` and ``n_links`` per tile and linked value."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        block_ids = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        adjacency = compare(_get_value_array(tile), left, right)
        if low == high:
            adjacency = np.triu(adjacency, 1)
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += adjacency @ copies[right]
        n_links[right] += copies[left] @ adjacency
        rows, columns = np.nonzero(adjacency)
        roots = tile["id"].take(find_local_roots(len(tile), left[rows], right[columns]))
        return pa.table({"id": tile["id"], "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    own_block = F.xxhash64("cell.key", _block_id(F.col("cell.blocks")))
    partner_block = F.xxhash64("partner.key", "partner_block")
    tile_keys = F.least(own_block, partner_block).alias("low"), F.greatest(
        own_block, partner_block
    ).alias("high")
    tiles_df = (
        routed_df.withColumn("partner", F.explode("partners"))
        .withColumn("partner_block", F.explode(_all_block_ids(F.col("partner.blocks"))))
        .select("id", "value", "copies", own_block.alias("block"), *tile_keys)
    )
    schema_df = tiles_df.select(
        "id", F.col("id").alias("root"), F.col("copies").alias("n_links")
    )
    return _apply_by_group(tiles_df, ["low", "high"], link_tile, schema_df)


def _build_clusters(representatives_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Return the link count and cluster root for each fingerprint that has duplicates or links."""
    link_counts_df = verified_df.groupBy("id").agg(F.sum("n_links").alias("to_others"))
    roots_df = connected_components(verified_df.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    return materialize(
        representatives_df.join(link_counts_df, "id", "left")
        .join(roots_df, "id", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.zeroifnull("to_others")).alias("n_links"),
            F.coalesce("root", "id").alias("root"),
            F.col("copies").alias(GROUP_SIZE),
        )
        .filter(F.col("n_links") > 0)
    )


def _apply_by_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema_df: DataFrame,
) -> DataFrame:
    """Apply ``func`` to each group, taking the output schema from ``schema_df``.

    The partition count is explicit so Spark does not coalesce small but compute-heavy partitions.
    """
    grouped = df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)
    return grouped.applyInArrow(func, schema_df.schema.toNullable())


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _get_value_array(table: pa.Table) -> pa.Array:
    return table["value"].combine_chunks()
