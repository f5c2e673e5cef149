"""Row numbering, overlap detection and gap detection for unique ids that arrive in slices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.functions.numbers import bucket_index, highest_bit, shift_left
from clickyard.operators.lookup import join_lookup
from clickyard.operators.ordering import with_row_number
from clickyard.operators.running import (
    previous_value,
    running_max,
    running_sum,
    with_running_values,
)

_MASK_BITS = 64


def id_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and the minimum and maximum id."""
    return [
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]


def number_by_slice(df: DataFrame) -> DataFrame:
    """Number ids within each slice and globally, ordering slices by their minimum id."""
    numbered_df = with_row_number(
        df.select("id", "slice_id"), ["slice_id", "id"], "place"
    )
    slices_df = numbered_df.groupBy("slice_id").agg(
        F.count("*").alias("size"),
        F.min("id").alias("min_id"),
        F.min("place").alias("first_place"),
    )
    offsets_df = with_running_values(
        slices_df, ["min_id"], {"through": running_sum("size")}
    ).select(
        "slice_id",
        "first_place",
        (F.col("through") - F.col("size")).alias("rows_before"),
    )
    slice_row_no = F.col("place") - F.col("first_place") + 1
    return join_lookup(numbered_df, offsets_df, ["slice_id"]).select(
        "id",
        "slice_id",
        slice_row_no.alias("slice_row_no"),
        (F.col("rows_before") + slice_row_no).alias("row_no"),
    )


def group_overlapping_slices(df: DataFrame) -> DataFrame:
    """Group slices whose id ranges overlap, directly or transitively.

    A sweep line over the range endpoints counts the open slices at each id, avoiding pairwise
    comparisons. A slice starts a new group if no other is open; otherwise it joins the latest one.
    """
    slices_df = df.groupBy("slice_id").agg(*id_range_aggregates())
    endpoints_df = slices_df.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.col("min_id").alias("at"), F.lit(False).alias("closes")),
                F.struct(F.col("max_id").alias("at"), F.lit(True).alias("closes")),
            )
        ),
    ).withColumn("step", F.when(F.col("closes"), -1).otherwise(1))
    open_counts_df = with_running_values(
        endpoints_df, ["at", "closes"], {"open_slices": running_sum("step")}
    )
    slice_starts_df = open_counts_df.filter(~F.col("closes")).select(
        *slices_df.columns,
        F.when(F.col("open_slices") == 1, F.col("min_id")).alias("opens_at")
    )
    grouped_df = with_running_values(
        slice_starts_df, ["min_id"], {"group_start": running_max("opens_at")}
    )
    group_stats_df = grouped_df.groupBy("group_start").agg(
        F.min_by("slice_id", "min_id").alias("group_slice_id"),
        F.count("*").alias("group_slices"),
    )
    return join_lookup(grouped_df, group_stats_df, ["group_start"]).drop(
        "opens_at", "group_start"
    )


def find_id_gaps(df: DataFrame) -> DataFrame:
    """Return one row per contiguous range of missing ids, with the count of ids before it.

    Ids are aggregated map-side into 64-bit masks, so only the masks are shuffled and sorted.
    """
    running_values = {
        "through": running_sum("size"),
        "before_block": previous_value("max_id"),
    }
    blocks_df = with_running_values(_build_id_bitmasks(df), ["base"], running_values)
    mask = F.col("mask")
    bit = F.col("bit")
    base = F.col("base")
    # A gap can only end just before an id whose predecessor is not in the mask.
    run_start_mask = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    bits_df = blocks_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)))
    )
    candidates_df = bits_df.filter(F.bit_get(run_start_mask, bit) == 1)

    lower_bits = mask.bitwiseAND(F.bitwise_not(shift_left(-1, bit)))
    previous_id = F.when(lower_bits == 0, F.col("before_block")).otherwise(
        base + highest_bit(lower_bits)
    )
    return candidates_df.filter(previous_id + 1 < base + bit).select(
        (previous_id + 1).alias("gap_start"),
        (base + bit - 1).alias("gap_end"),
        (F.col("through") - F.col("size") + F.bit_count(lower_bits)).alias(
            "rows_before"
        ),
    )


def _build_id_bitmasks(df: DataFrame) -> DataFrame:
    """Return one row per 64-id block starting at ``base``, with a ``mask`` of the ids present."""
    bit = bucket_index("id", _MASK_BITS)
    return df.groupBy((F.col("id") - bit).alias("base")).agg(
        F.bit_or(shift_left(1, bit)).alias("mask"),
        F.count("*").alias("size"),
        F.max("id").alias("max_id"),
    )
