"""Prefix filtering to split hash buckets that are oversized because of shared boilerplate.

With elements ordered by ascending frequency, two sets with Jaccard similarity t share an element
among the first ``size - ceil(t * size) + 1`` of each (Chaudhuri, Ganti and Kaushik, 2006). A set
with that many rare elements can therefore find all its matches through them and be removed from the
oversized bucket. Frequencies are computed over complete sets, and no similar pair is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.groups import GROUP_SIZE, salted_join
from clickyard.workspace import materialize

# Rounding may make a prefix one element too long, but never too short.
_EPSILON = 1e-6


def build_prefix_buckets(
    sets: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Assign prefix buckets to each set in a table of ``id`` and distinct ``elements``.

    ``finer`` lists a set's prefix buckets, each holding at most ``max_bucket_size`` sets. ``stays``
    is true if the set must also remain in its original bucket. Any two sets that meet the threshold
    either both remain or share a prefix bucket. Sets with no shared elements are omitted.
    """
    entries = sets.select(
        "id", F.size("elements").alias("size"), F.explode("elements").alias("it")
    )
    shared_elements = materialize(
        entries.groupBy("it")
        .agg(F.count("*").alias(GROUP_SIZE))
        .filter(F.col(GROUP_SIZE) > 1)
    )
    rare_element = F.when(
        F.col(GROUP_SIZE) <= max_bucket_size, F.struct(GROUP_SIZE, "it")
    )
    set_stats = (
        salted_join(entries, shared_elements, "it", "id")
        .groupBy("id", "size")
        .agg(
            F.count("*").alias("in_others"),
            F.sort_array(F.collect_list(rare_element)).alias("rare"),
        )
    )
    # Elements unique to a set sort first but yield no candidates, so omit them from the prefix.
    min_overlap = F.ceil(F.col("size") * threshold - _EPSILON)
    prefix_length = F.greatest(F.col("in_others") - min_overlap + 1, F.lit(0)).cast(
        "int"
    )
    return set_stats.select(
        "id",
        F.slice("rare.it", 1, prefix_length).alias("finer"),
        (F.size("rare") < prefix_length).alias("stays"),
    )
