"""Jobs that analyze past streaming runs using the sink log."""

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.run_logs import (
    compare_engines,
    audit_deliveries,
    compute_line_latencies,
    compute_throughput_per_minute,
)
from clickyard.sources.tables import FEED_LINES, SINK_LOG, STREAM_RUNS


def engine_latency_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the end-to-end latency of streaming engines on the same feed lines."""
    return compare_engines(compute_line_latencies(*_read_run_tables(spark, data_dir)))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-minute throughput to show bursts and stalls."""
    return compute_throughput_per_minute(SINK_LOG.read(spark, data_dir))


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run with the feed: count delivered, missed, duplicate and replayed lines."""
    return audit_deliveries(*_read_run_tables(spark, data_dir))


def _read_run_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.read(spark, data_dir) for table in (SINK_LOG, STREAM_RUNS, FEED_LINES)
    ]
