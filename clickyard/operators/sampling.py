"""Previews, samples and sample-based estimates for large datasets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.events import EVENT_TYPES, has_event_type, has_valid_price

SAMPLE_FRACTION = 0.02


def get_first_rows(df: DataFrame, order_cols: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows with a ``row_no``. Each task keeps only its local top ``n``."""
    other_cols = [column for column in df.columns if column not in order_cols]
    top_rows = df.orderBy(*order_cols).limit(n)
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*order_cols, *other_cols))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows").alias("place", "row")).select(
        (F.col("place") + 1).alias("row_no"), "row.*"
    )


def sample_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None
) -> DataFrame:
    """Sample rows with probability ``fraction``. Repeatable only for the same seed and file layout."""
    # Pass both by keyword: PySpark ignores a keyword seed that follows a positional fraction.
    return df.sample(fraction=fraction, seed=seed)


def sample_by_key(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = 7
) -> DataFrame:
    """Sample about ``fraction`` of the non-null keys and return all of their rows.

    Selection depends only on an MD5 hash of the seed and key, so any engine can reproduce it, and
    a larger fraction returns a superset of a smaller one.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), F.col(key).cast("string")))
    max_hash = min(math.ceil(fraction * 2**32), 2**32) - 1
    # Hex strings of equal length sort in numeric order.
    return df.filter(F.substring(digest, 1, 8) <= f"{max_hash:08x}")


def estimate_totals(
    events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None
) -> DataFrame:
    """Estimate totals per event type from a sample of the events with valid prices."""
    aggs_by_type = [
        F.struct(
            F.lit(event_type).alias("event_type"),
            F.count_if(has_event_type(event_type)).alias("sampled_rows"),
            F.sum(F.when(has_event_type(event_type), F.col("price"))).alias(
                "price_sum"
            ),
        )
        for event_type in EVENT_TYPES
    ]
    sampled = sample_rows(events.filter(has_valid_price()), fraction, seed)
    totals = sampled.agg(F.array(*aggs_by_type).alias("types")).select(
        F.inline("types")
    )
    return totals.select(
        "event_type",
        "sampled_rows",
        F.round(F.col("sampled_rows") / fraction).cast("bigint").alias("est_rows"),
        F.coalesce(F.col("price_sum") * (1 / fraction), F.lit(0.0)).alias(
            "est_price_sum"
        ),
    )
