"""Next-fit bin packing that stays parallel even when one key holds most of the items.

The algorithm is sequential: an item goes into the current bin if it fits, and opens a new bin
otherwise. Using cumulative sizes, each item becomes a transition on the state ``(limit, bin_no)``:
an item that ends past the limit opens a bin and sets the limit to its start offset plus capacity.

A group that fits in one bin needs only its totals and is not sorted. Other small groups are each
scanned by one task. Large groups are split into chunks. A chunk's entry state is not known up
front, but only items within one capacity of its start can be the first to open a bin. For each of
those, the chunk computes a shortcut: one transition equivalent to the whole chunk. Joins compose
the shortcuts by pointer jumping until every entry state is known, then all chunks are scanned in
parallel. No group processed by one task exceeds the chunk size, however small the items are.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.numbers import integer_divide
from clickyard.operators.lookup import join_lookup
from clickyard.operators.running import (
    RunningFunction,
    running_row_number,
    running_max,
    running_sum,
    with_running_values,
    with_running_values_in_small_groups,
)
from clickyard.session import register_module_by_value, get_parallelism
from clickyard.workspace import materialize

ITEMS_PER_CHUNK = 200_000

_TRANSITION_COLUMNS = ["_end", "_next_limit", "_opens"]
_STATE_COLUMNS = ["_limit", "bin_no"]

register_module_by_value(__name__)


def pack_bins_in_order(
    items: DataFrame,
    key: str,
    order_col: str,
    size_col: str,
    capacity: int,
    piece_items: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Add ``bin_no`` (1-based per ``key``), ``bin_items`` and ``bin_size`` to each item.

    Keys must be non-null, and sizes must be between 0 and ``capacity``.
    """
    aggs = F.count("*").alias("bin_items"), F.sum(size_col).alias("bin_size")
    group_totals = materialize(items.groupBy(key).agg(*aggs))
    with_totals = join_lookup(items, group_totals, [key], stored=True)
    fits_one_bin = F.col("bin_size") <= capacity
    is_large = F.col("bin_items") > piece_items

    single_bin = with_totals.filter(fits_one_bin).withColumn(
        "bin_no", F.lit(1).cast("bigint")
    )
    small_groups = with_totals.filter(~fits_one_bin & ~is_large).select(items.columns)
    packed = _pack_small_groups(
        small_groups, key, order_col, size_col, capacity
    ).unionByName(single_bin)
    if group_totals.filter(~fits_one_bin & is_large).isEmpty():
        return packed
    large_groups = with_totals.filter(~fits_one_bin & is_large).select(items.columns)
    return packed.unionByName(
        _pack_large_groups(
            large_groups, key, order_col, size_col, capacity, piece_items
        )
    )


def _pack_small_groups(
    items: DataFrame, key: str, order_col: str, size_col: str, capacity: int
) -> DataFrame:
    with_offsets = with_running_values_in_small_groups(
        items, [order_col], _position_and_offset_specs(size_col), [key]
    )
    initialized = _with_transitions(with_offsets, size_col, capacity).withColumns(
        _initial_state(capacity)
    )
    scanned = initialized.sortWithinPartitions(key, order_col).mapInArrow(
        _take_steps, initialized.schema
    )
    bin_window = Window.partitionBy(key, "bin_no")
    return scanned.select(
        *items.columns,
        "bin_no",
        F.count("*").over(bin_window).alias("bin_items"),
        F.sum(size_col).over(bin_window).alias("bin_size"),
    )


def _pack_large_groups(
    items: DataFrame,
    key: str,
    order_col: str,
    size_col: str,
    capacity: int,
    piece_items: int,
) -> DataFrame:
    with_offsets = with_running_values(
        items, [order_col], _position_and_offset_specs(size_col), [key]
    )
    scanned = _scan_states(
        _with_transitions(with_offsets, size_col, capacity), key, capacity, piece_items
    )
    packed = materialize(scanned.select(*items.columns, "bin_no"))
    # A bin can hold any number of zero-size items, so a window partitioned by bin is unsafe.
    bin_totals = packed.groupBy(key, "bin_no").agg(
        F.count("*").alias("bin_items"), F.sum(size_col).alias("bin_size")
    )
    return join_lookup(packed, bin_totals, [key, "bin_no"])


def _position_and_offset_specs(size_col: str) -> dict[str, RunningFunction]:
    return {"_place": running_row_number(), "_end": running_sum(size_col)}


def _with_transitions(df: DataFrame, size_col: str, capacity: int) -> DataFrame:
    """Add the state transition to apply when an item does not fit in the current bin."""
    next_limit = F.col("_end") - F.col(size_col) + capacity
    return df.withColumns(
        {"_next_limit": next_limit, "_opens": F.lit(1).cast("bigint")}
    )


def _initial_state(capacity: int) -> dict[str, Column]:
    """Return state columns that are initialized on each group's first row and null elsewhere."""
    is_first_row = F.col("_place") == 1
    values = {"_limit": capacity, "bin_no": 1}
    return {
        name: F.when(is_first_row, value).cast("bigint")
        for name, value in values.items()
    }


def _scan_states(
    transitions: DataFrame, key: str, capacity: int, chunk_size: int
) -> DataFrame:
    """Add the state after each transition, in chunks of ``chunk_size`` consecutive rows."""
    transitions = transitions.withColumn(
        "_piece", integer_divide(F.col("_place") - 1, chunk_size)
    )
    projected = transitions.select(key, "_piece", "_place", *_TRANSITION_COLUMNS)
    shortcuts = projected.groupBy(key, "_piece").applyInPandas(
        lambda piece: _shortcuts(piece, capacity), projected.schema
    )
    chunk_start = (F.col("_piece") * chunk_size + 1).alias("_place")
    entry_states = _compute_entry_states(materialize(shortcuts), key, capacity).select(
        key, chunk_start, *_STATE_COLUMNS
    )
    initialized = transitions.join(materialize(entry_states), [key, "_place"], "left")
    return (
        initialized.repartition(
            get_parallelism(transitions.sparkSession), key, "_piece"
        )
        .sortWithinPartitions(key, "_place")
        .mapInArrow(_take_steps, initialized.schema)
    )


def _compute_entry_states(shortcuts: DataFrame, key: str, capacity: int) -> DataFrame:
    """Compute each chunk's entry state. A chunk that opens no bin leaves the state unchanged."""
    chunks = shortcuts.groupBy(key, "_piece").agg(F.min("_place").alias("_place"))
    resolved = (
        chunks.filter(F.col("_place") == 1)
        .withColumns(_initial_state(capacity))
        .drop("_place")
    )
    jumps = _build_jumps(shortcuts, key, resolved)
    while True:
        next_states = materialize(
            jumps.join(resolved.drop("_piece"), [key, "_limit"]).select(
                key,
                (F.col("_piece") + 1).alias("_piece"),
                F.col("_next_limit").alias("_limit"),
                (F.col("bin_no") + F.col("_opens")).alias("bin_no"),
            )
        )
        if next_states.isEmpty():
            break
        resolved = resolved.unionByName(next_states)
        jumps = _double_jumps(jumps, key)
    forward_fill = {name: running_max(name) for name in _STATE_COLUMNS}
    chunk_states = chunks.join(resolved, [key, "_piece"], "left")
    return with_running_values_in_small_groups(
        chunk_states, ["_piece"], forward_fill, [key]
    )


def _build_jumps(
    shortcuts: DataFrame, key: str, initial_states: DataFrame
) -> DataFrame:
    """Map each possible chunk entry ``_limit`` to the first shortcut that ends past it."""
    limits = initial_states.select(key, "_limit").union(
        shortcuts.select(key, "_next_limit")
    )
    probes = limits.distinct().withColumn("_back", -F.col("_limit"))
    candidates = shortcuts.select(key, -F.col("_end"), -F.col("_place")).toDF(
        key, "_back", "_ahead"
    )
    # Nulls sort first, so in descending order a limit follows only the shortcuts that end past it.
    combined = probes.unionByName(candidates, allowMissingColumns=True)
    scanned = with_running_values(
        combined, ["_back", "_ahead"], {"_first": running_max("_ahead")}, [key]
    )
    matches = scanned.select(key, "_limit", (-F.col("_first")).alias("_place")).dropna()
    jumps = join_lookup(matches, shortcuts, [key, "_place"], stored=True)
    return materialize(jumps.drop("_place", "_end"))


def _double_jumps(jumps: DataFrame, key: str) -> DataFrame:
    """Compose each jump with its successor, dropping jumps that have none."""
    first_jumps = jumps.drop("_piece").withColumnsRenamed(
        {"_next_limit": "_via", "_opens": "_before"}
    )
    joined = join_lookup(
        first_jumps,
        jumps.withColumnRenamed("_limit", "_via"),
        [key, "_via"],
        stored=True,
    )
    composed = joined.withColumn("_opens", F.col("_before") + F.col("_opens"))
    return materialize(
        composed.filter(F.col("_opens").isNotNull()).select(jumps.columns)
    )


def _shortcuts(piece: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Extend each possible first transition to the end of the chunk by pointer jumping."""
    piece = piece.sort_values("_place").drop_duplicates("_end")
    end_offsets, next_limits, bins_opened = (
        piece[name].to_numpy(copy=True) for name in _TRANSITION_COLUMNS
    )
    successors = np.searchsorted(end_offsets, next_limits, side="right")
    while (active := np.flatnonzero(successors < len(end_offsets))).size:
        targets = successors[active]
        bins_opened[active] += bins_opened[targets]
        next_limits[active] = next_limits[targets]
        successors[active] = successors[targets]
    num_reachable = (
        np.searchsorted(end_offsets, end_offsets[0] + capacity, side="right") + 1
    )
    return piece.assign(_next_limit=next_limits, _opens=bins_opened).head(num_reachable)


def _take_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Populate the state columns, which on input are set only on the first row of each chunk.

    Bin boundaries are found by binary search, skipping the items in between.
    """
    limit = bin_no = 0
    for batch in batches:
        end_offsets, next_limits, bins_opened = (
            batch[name].to_numpy() for name in _TRANSITION_COLUMNS
        )
        limits, bin_nos = (
            batch[name].fill_null(0).to_numpy().copy() for name in _STATE_COLUMNS
        )
        boundaries = sorted({0, *np.flatnonzero(bin_nos), len(batch)})
        for row, chunk_end in pairwise(boundaries):
            if bin_nos[row]:
                limit, bin_no = limits[row], bin_nos[row]
            while row < chunk_end:
                if end_offsets[row] > limit:
                    limit = next_limits[row]
                    bin_no = bin_no + bins_opened[row]
                bin_end = (
                    row
                    + 1
                    + end_offsets[row + 1 : chunk_end].searchsorted(limit, side="right")
                )
                limits[row:bin_end], bin_nos[row:bin_end] = limit, bin_no
                row = bin_end
        for name, values in zip(_STATE_COLUMNS, (limits, bin_nos)):
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values)
            )
        yield batch
