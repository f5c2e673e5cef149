"""Latency, throughput and completeness metrics computed from streaming run logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.numbers import integer_divide
from clickyard.functions.times import (
    MILLIS_PER_MINUTE,
    micros_between,
    seconds_since_epoch,
)
from clickyard.operators.lookup import join_lookup
from clickyard.operators.percentiles import exact_percentiles
from clickyard.operators.running import running_sum, with_running_values
from clickyard.workspace import materialize


def compute_line_latencies(
    log: DataFrame, runs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Convert durations since a run's start to ``latency_ms`` since the line's arrival."""
    min_durations = (
        log.filter(_has_finite_duration())
        .groupBy("line_id", "run_id")
        .agg(F.min("processing_duration").alias("duration"))
    )
    with_runs = join_lookup(
        min_durations, runs.drop("stopped_at"), ["run_id"], stored=True
    )
    offset_micros = micros_between(F.col("received_at"), F.col("started_at"))
    # Add whole milliseconds first so that equal latencies stay equal as doubles.
    remainder = F.pmod(offset_micros, F.lit(1000))
    latency = (
        F.col("duration")
        + integer_divide(offset_micros - remainder, 1000)
        + remainder / 1000
    )
    return (
        with_runs.filter(F.isnotnull("engine"))
        .join(lines.select("line_id", "received_at"), "line_id")
        .select("line_id", "engine", latency.alias("latency_ms"))
    )


def compare_engines(latencies: DataFrame) -> DataFrame:
    """Compute each engine's wins and exact latency stats on lines processed by multiple engines."""
    min_latencies = latencies.groupBy("line_id", "engine").agg(
        F.min("latency_ms").alias("latency_ms")
    )
    # After the aggregation, each line has one row per engine.
    line_window = Window.partitionBy("line_id").orderBy("latency_ms")
    prev_latency = F.lag("latency_ms").over(line_window)
    next_latency = F.lead("latency_ms").over(line_window)
    compared = min_latencies.select(
        "engine",
        "latency_ms",
        (prev_latency.isNull() & (F.col("latency_ms") < next_latency)).alias("won"),
        F.coalesce(prev_latency, next_latency).isNotNull().alias("contested"),
    )
    shared_lines = materialize(compared.filter("contested").drop("contested"))
    totals = shared_lines.groupBy("engine").agg(
        F.count("*").alias("line_count"),
        F.count_if("won").alias("wins"),
        F.avg("latency_ms").alias("mean_ms"),
    )
    percentile_cols = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    percentiles = (
        exact_percentiles(shared_lines, "latency_ms", ["engine"])
        .groupBy("engine")
        .agg(
            *(
                _latency_at_percentile(percentile).alias(name)
                for name, percentile in percentile_cols.items()
            )
        )
    )
    return totals.join(percentiles, "engine")


def compute_throughput_per_minute(log: DataFrame) -> DataFrame:
    """Count each run's output per elapsed minute, with a running total and preceding idle time."""
    duration = F.col("processing_duration")
    minute_counts = (
        log.filter(_has_finite_duration() & (duration >= 0))
        .groupBy("run_id", F.floor(duration / MILLIS_PER_MINUTE).alias("minute_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )
    # Window partitions stay small: at most one row per minute, regardless of the run's volume.
    run_window = Window.partitionBy("run_id").orderBy("minute_no")
    prev_minute = F.lag("minute_no", default=-1).over(run_window)
    return minute_counts.withColumns(
        {
            "rows_so_far": F.sum("row_count").over(run_window),
            "idle_minutes": F.col("minute_no") - 1 - prev_minute,
        }
    )


def audit_deliveries(log: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines that arrived during each run, and those it missed, duplicated or replayed."""
    received_at = F.col("received_at")
    started_at = F.col("started_at")
    stopped_at = F.col("stopped_at")
    is_expected = (received_at >= started_at) & (
        stopped_at.isNull() | (received_at < stopped_at)
    )
    log_counts = log.groupBy("run_id", "line_id").count()
    delivery_stats = (
        join_lookup(log_counts, runs.drop("engine"), ["run_id"], stored=True)
        .filter(started_at.isNotNull())
        .join(lines.select("line_id", "received_at"), "line_id", "left")
        .groupBy("run_id")
        .agg(
            F.count_if(is_expected).alias("delivered_lines"),
            (F.count("*") - F.count_if(is_expected)).alias("outside_lines"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )
    return (
        runs.join(_count_expected_lines(runs, lines), "run_id")
        .join(delivery_stats, "run_id", "left")
        .fillna(0, ["delivered_lines", "outside_lines", "repeated_rows"])
        .select(
            "run_id",
            "engine",
            "due_lines",
            "delivered_lines",
            (F.col("due_lines") - F.col("delivered_lines")).alias("missed_lines"),
            "outside_lines",
            "repeated_rows",
        )
    )


def _count_expected_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the arrivals during each run without a range join between runs and lines.

    Run boundaries and arrivals are unioned into one timeline. The result is the cumulative count
    at the stop minus that at the start. Arrivals keep their exact timestamp only in minutes that
    contain a boundary; every other minute is aggregated to a single row.
    """
    ts = F.col("at")
    minute = integer_divide(seconds_since_epoch(ts), 60)
    # A null stop time sorts after every minute.
    boundaries = runs.unpivot(
        "run_id", ["started_at", "stopped_at"], "edge", "at"
    ).withColumns(
        {"minute": F.coalesce(minute, F.lit(2**63 - 1)), "arrivals": F.lit(0)}
    )
    boundary_minutes = boundaries.select(
        "minute", F.lit(True).alias("holds_edge")
    ).distinct()
    arrivals = lines.select(F.col("received_at").alias("at")).withColumn(
        "minute", minute
    )
    arrival_counts = (
        join_lookup(arrivals, boundary_minutes, ["minute"])
        .groupBy("minute", F.when(F.col("holds_edge"), ts).alias("at"))
        .agg(F.count("*").alias("arrivals"))
    )
    timeline = boundaries.unionByName(arrival_counts, allowMissingColumns=True)
    # Boundary rows have zero arrivals, so they sort before lines with the same timestamp.
    order_cols = ["minute", "at", "arrivals"]
    cumulative = with_running_values(
        timeline, order_cols, {"before": running_sum("arrivals")}
    )
    signed_count = F.when(F.col("edge") == "stopped_at", F.col("before")).otherwise(
        -F.col("before")
    )
    return (
        cumulative.filter(F.isnotnull("edge"))
        .groupBy("run_id")
        .agg(F.greatest(F.sum(signed_count), F.lit(0)).alias("due_lines"))
    )


def _has_finite_duration() -> Column:
    return F.abs("processing_duration") < float("inf")


def _latency_at_percentile(percentile: int) -> Column:
    return F.max(F.when(F.col("percent_no") == percentile, F.col("latency_ms")))
