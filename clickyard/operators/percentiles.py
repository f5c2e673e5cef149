"""Exact percentiles from global ranks, and low-cost approximate range boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.numbers import integer_divide
from clickyard.functions.times import EPOCH, micros_between, timestamp_literal
from clickyard.operators.lookup import join_lookup
from clickyard.operators.running import running_sum, with_running_values

_EXACT_DOUBLE_LIMIT = 2**53


def exact_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute nearest-rank percentiles 1 to 100 for each group, without interpolation.

    Returns ``by``, ``percent_no``, ``rank``, the value at that rank and ``rows_at_or_below``.
    Duplicate values are aggregated before sorting, so frequent values do not cause skew.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    ranked = with_running_values(
        value_counts, [value_col], {"rows_at_or_below": running_sum("_ties")}, by
    )
    totals = ranked.groupBy(*by).agg(F.sum("_ties").alias("_total"))
    if by:
        ranked = join_lookup(ranked, totals, by)
    else:
        ranked = ranked.withColumn("_total", F.lit(totals.first()[0]).cast("bigint"))

    cumulative_count = F.col("rows_at_or_below")
    total = F.col("_total")
    first_percentile = (
        integer_divide(100 * (cumulative_count - F.col("_ties")), total) + 1
    )
    last_percentile = integer_divide(100 * cumulative_count, total)
    return (
        ranked.filter(first_percentile <= last_percentile)
        .withColumn(
            "percent_no", F.explode(F.sequence(first_percentile, last_percentile))
        )
        .select(
            *by,
            F.col("percent_no").cast("int"),
            integer_divide(F.col("percent_no") * total + 99, 100).alias("rank"),
            value_col,
            cumulative_count,
        )
    )


def approximate_time_bounds(
    df: DataFrame, ts_col: str, num_ranges: int = 100, relative_error: float = 0.0002
) -> DataFrame:
    """Find timestamps in ``df`` that split it into ``num_ranges`` ranges of roughly equal size.

    Each bound's rank error is at most ``relative_error`` times the row count. The data is not
    sorted; quantile sketches of bounded size are merged by tree aggregation.
    """
    micros_df = df.select(
        micros_between(timestamp_literal(EPOCH), F.col(ts_col)).alias("micros")
    )
    probabilities = [bound_no / num_ranges for bound_no in range(1, num_ranges)]
    estimates = sorted(
        micros_df.approxQuantile("micros", probabilities, relative_error)
    )

    # The sketch stores doubles, which lose microsecond precision centuries away from the epoch.
    imprecise = [
        estimate for estimate in estimates if abs(estimate) >= _EXACT_DOUBLE_LIMIT
    ]
    exact_micros = {}
    if imprecise:
        as_double = F.col("micros").cast("double")
        matches = micros_df.filter(as_double.isin(imprecise))
        exact_micros = dict(matches.groupBy(as_double).agg(F.min("micros")).collect())

    bounds = F.lit(
        [exact_micros.get(estimate, int(estimate)) for estimate in estimates]
    )
    return df.sparkSession.tvf.posexplode(bounds.cast("array<bigint>")).select(
        (F.col("pos") + 1).alias("bound_no"),
        F.timestamp_add("MICROSECOND", F.col("col"), timestamp_literal(EPOCH)).alias(
            "bound_ts"
        ),
    )
