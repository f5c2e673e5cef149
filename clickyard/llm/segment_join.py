"""The partition-based edit similarity join of Li, Deng, Wang and Feng (2011), on DataFrames.

If a line is split into k + 1 segments, k edits leave at least one segment intact and near its
original offset. Each line is therefore indexed by its segments, and probes the index with the few
substrings that could be such a segment of a line of equal or slightly shorter length. Candidate
pairs are verified by edit distance.

Templated lines cause skew, as millions of them can share a segment. If two lines are near
duplicates aligned on that segment, they remain near duplicates once it is removed. Such lines are
recursively partitioned by their remaining text until the groups are small enough. No matching pair
is missed, and pairs are never materialized.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import with_column_evaluated_once
from clickyard.functions.numbers import integer_divide
from clickyard.llm.edit_distance import bounded_edit_distance, character_signature
from clickyard.llm.groups import GROUP_SIZE, salted_join
from clickyard.session import get_parallelism
from clickyard.workspace import materialize

# Lines in a key group of at least this size get signatures, which prune most pairs cheaply.
_HOT_KEY_THRESHOLD = 8
# Recursive partitioning multiplies a line's entries, more so for longer lines. It is cheaper than
# comparing blocks only when a key has more than this many blocks per character of its segment.
_BLOCKS_PER_CHARACTER = 8
_COMPARISON_COLUMNS = ("place", "indexed", "length", "signature", "line")
_GRID_CELL_COLUMNS = ("key", "row", "column")


def with_segment_keys(rows: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Add ``keys``: the hashes of the text's ``max_edits + 1`` segments, then of its probes."""

    def segment_key(number: int, start: Column, width: Column) -> Column:
        return F.xxhash64(F.lit(number), F.substring(text, start + 1, width))

    return _with_substrings(rows, text, max_edits, "keys", segment_key)


def find_shared_key_entries(
    lines: DataFrame, max_edits: int, spread_by: str, can_index: Column | bool = True
) -> DataFrame:
    """Explode ``keys`` and keep the keys with multiple entries, at least one of them indexed."""
    entries = (
        lines.select("*", F.posexplode("keys").alias("key_no", "key"))
        .withColumn("indexed", (F.col("key_no") <= max_edits) & can_index)
        .drop("keys")
    )
    shared_keys = materialize(
        entries.groupBy("key")
        .agg(F.count("*").alias(GROUP_SIZE), F.bool_or("indexed").alias("in_index"))
        .filter((F.col(GROUP_SIZE) > 1) & F.col("in_index"))
        .drop("in_index")
    )
    return salted_join(entries, shared_keys.hint("shuffle_hash"), "key", spread_by)


def find_later_near_duplicates(
    lines: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Return the ``place`` of every near duplicate of an earlier ``line``, possibly more than once.

    ``shared`` holds a line's rows from ``find_shared_key_entries``. Each line is first compared
    only with the earliest line of each key, which resolves a near-duplicate cluster of any size in
    linear time. Unmatched lines are then compared with all others, in blocks of ``block_size``.
    """
    has_hot_key = F.array_max(F.col("shared")[GROUP_SIZE]) >= _HOT_KEY_THRESHOLD
    signature = F.when(has_hot_key, character_signature(F.col("line")))
    with_signatures = materialize(
        lines.withColumns({"length": F.length("line"), "signature": signature})
    )
    entries = with_signatures.select(
        "*", F.col("line").alias("rest"), F.inline("shared")
    ).drop("shared")

    is_match = _is_near_duplicate(max_edits)
    num_blocks, num_unmatched_blocks = (
        F.ceil(F.col(name) / block_size) for name in (GROUP_SIZE, "open_lines")
    )
    width = F.col("segment.width")
    should_split = (width > 0) & (num_unmatched_blocks > _BLOCKS_PER_CHARACTER * width)
    duplicates = with_signatures.select("place").limit(0)
    while True:
        first_entry = F.min(F.struct(*_COMPARISON_COLUMNS, GROUP_SIZE)).alias("first")
        earliest = entries.groupBy("key").agg(first_entry).select("key", "first.*")
        duplicates = duplicates.union(
            _grid_semi_join(entries, num_blocks, earliest, F.lit(1), is_match)
        )
        candidates = entries.filter(F.col(GROUP_SIZE) > 2)
        candidates = _with_substrings(candidates, "rest", max_edits, "segment", _span)
        candidates = candidates.withColumn("segment", F.col("segment")[F.col("key_no")])
        entries = _filter_unresolved_keys(candidates, duplicates)
        block_entries = entries.filter(~should_split)
        unmatched = block_entries.filter("is_open")
        duplicates = duplicates.union(
            _grid_semi_join(
                unmatched, num_unmatched_blocks, block_entries, num_blocks, is_match
            )
        )
        if entries.filter(should_split).isEmpty():
            return duplicates
        entries = _without_segment(entries.filter(should_split), max_edits)


def _filter_unresolved_keys(entries: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep the entries of keys that still have unmatched lines, and add the unmatched count."""
    flagged = entries.join(
        duplicates.distinct().withColumn("is_open", F.lit(False)), "place", "left"
    )
    flagged = flagged.fillna({"is_open": True})
    counts = F.count("*").alias(GROUP_SIZE), F.count_if("is_open").alias("open_lines")
    unresolved_keys = materialize(
        flagged.groupBy("key").agg(*counts).filter("open_lines > 0")
    )
    return materialize(
        salted_join(flagged.drop(GROUP_SIZE), unresolved_keys, "key", "place")
    )


def _without_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Remove the shared segment and re-key the remaining text, scoped to the parent key."""
    remainder = F.overlay(
        "rest", F.lit(""), F.col("segment.start") + 1, F.col("segment.width")
    )
    shortened = entries.select(
        "key", *_COMPARISON_COLUMNS, F.explode(F.array(remainder)).alias("rest")
    )
    scoped_keys = F.transform("keys", lambda child_key: F.xxhash64("key", child_key))
    keyed = with_segment_keys(shortened, "rest", max_edits).withColumn(
        "keys", scoped_keys
    )
    return materialize(
        find_shared_key_entries(keyed.drop("key"), max_edits, "place", F.col("indexed"))
    )


def _with_substrings(
    rows: DataFrame,
    text: str,
    max_edits: int,
    output_column: str,
    build_element: Callable[..., Column],
) -> DataFrame:
    """Add an array column with ``build_element(number, start, width)`` for each segment and probe.

    The last segment is aligned to the end of the text. Some intact segment i has at most i edits
    before it and ``max_edits - i`` after it, which bounds its shift in a text at least as long.
    """
    length = F.col("_length")

    def build_array(width: Column) -> Column:
        starts = [(number, number * width) for number in range(max_edits)]
        starts.append((max_edits, length - width))
        for number in range(1, max_edits):
            shifts = range(-min(number, max_edits - number), number + 1)
            starts += [(number, number * width + shift) for shift in shifts if shift]
        return F.array(
            *(build_element(number, start, width) for number, start in starts)
        )

    # Inlining the widths into every element would exceed the JVM's method size limit in codegen.
    widths = F.struct(
        _segment_width(length, max_edits), _segment_width(length - max_edits, max_edits)
    )
    with_sizes = with_column_evaluated_once(rows, "_length", F.length(text))
    with_sizes = with_sizes.select(
        "*", F.inline(F.array(widths)).alias("_own", "_shorter")
    )
    own_width = F.col("_own")
    shorter_width = F.col("_shorter")
    shorter_probes = F.when(
        shorter_width < own_width, build_array(shorter_width)
    ).otherwise(F.array())
    return (
        with_column_evaluated_once(with_sizes, output_column, build_array(own_width))
        .withColumn(output_column, F.concat(output_column, shorter_probes))
        .select(*rows.columns, output_column)
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width for a text of the given length.

    The width is rounded down for long texts, so that most lengths within ``max_edits`` of each
    other share a width and one probe covers them all.
    """
    width = integer_divide(length, max_edits + 1).cast("int")
    return F.when(width >= 16, width - width % 4).otherwise(width)


def _span(number: int, start: Column, width: Column) -> Column:
    return F.struct(start.alias("start"), width.alias("width"))


def _grid_semi_join(
    later: DataFrame,
    rows: Column,
    earlier: DataFrame,
    columns: Column,
    condition: Column,
) -> DataFrame:
    """Semi-join by key, salting each key over a ``rows`` by ``columns`` grid to mitigate skew."""

    def partition_by_cell(
        entries: DataFrame,
        salt_axis: str,
        num_salts: Column,
        replica_axis: str,
        num_replicas: Column,
    ) -> DataFrame:
        return (
            entries.withColumn(salt_axis, F.pmod(F.hash("place"), num_salts))
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .select(*_GRID_CELL_COLUMNS, *_COMPARISON_COLUMNS)
            .repartition(get_parallelism(entries.sparkSession), *_GRID_CELL_COLUMNS)
        )

    left = partition_by_cell(later, "row", rows, "column", columns).alias("later")
    right = partition_by_cell(earlier, "column", columns, "row", rows).alias("earlier")
    same_cell = [
        F.col(f"later.{name}") == F.col(f"earlier.{name}")
        for name in _GRID_CELL_COLUMNS
    ]
    return materialize(
        left.join(right.hint("merge"), [*same_cell, condition], "semi").select("place")
    )


def _is_near_duplicate(max_edits: int) -> Column:
    """Build the near-duplicate join condition, with the cheap predicates first."""
    positions, indexed, lengths, signatures, lines = (
        (F.col(f"earlier.{name}"), F.col(f"later.{name}"))
        for name in _COMPARISON_COLUMNS
    )
    return (
        (F.abs(lengths[0] - lengths[1]) <= max_edits)
        & (
            F.zeroifnull(F.bit_count(signatures[0].bitwiseXOR(signatures[1])))
            <= 2 * max_edits
        )
        & (indexed[0] | indexed[1])
        & (positions[0] < positions[1])
        & (bounded_edit_distance(*lines, max_edits) <= max_edits)
    )
