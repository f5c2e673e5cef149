"""Latency benchmark comparing micro-batch and per-record delivery.

Both modes parse the same files in the same bounded-size batches. In ``micro_batch`` mode a line is
delivered when its batch is committed to the event table. In ``per_record`` mode it is delivered
when the executor passes it to the ``foreach`` sink, while the rest of its batch is still being read.
"""

import time
from collections import Counter
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard.session import register_module_by_value
from clickyard.sinks.quarantine import ACCEPTED, OUTPUT_COL
from clickyard.sources.replay import build_backlog
from clickyard.sources.tables import FEED_LINES
from clickyard.streaming.ingest import read_events, start_ingest, start_record_ingest
from clickyard.streaming.runner import BATCH_NO
from clickyard.workspace import new_temp_path, scratch_space

register_module_by_value(__name__)


class _HistogramAccumulatorParam(AccumulatorParam):
    """Accumulates a histogram of line counts by latency."""

    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter | list[int]) -> Counter:
        value1.update(value2)
        return value1


def run_latency_benchmark(
    spark: SparkSession,
    source_path: str,
    num_batches: int = 4,
    process_row: Callable[[Row], None] = lambda row: None,
) -> DataFrame:
    """Ingest the entire feed at ``source_path`` in both modes and compare delivery latency.

    Returns one row per ``mode`` with event and batch counts and the min, mean, p50, p99 and max
    latency, in milliseconds from the start of the run to delivery. Each mode first does an untimed
    warm-up on one file. ``process_row`` receives each record in ``per_record`` mode.
    """
    backlog = build_backlog(spark, source_path, FEED_LINES.schema, num_batches)
    modes = {
        "micro_batch": _run_micro_batch_mode,
        "per_record": lambda lines: _run_per_record_mode(lines, process_row),
    }
    summaries = []
    with scratch_space(spark):
        for mode, run in modes.items():
            run(backlog.stream_first_file(spark))
            summaries.append(
                _summarize_latencies(spark, mode, *run(backlog.stream(spark)))
            )
    return reduce(DataFrame.union, summaries)


def _run_micro_batch_mode(lines: DataFrame) -> tuple[Counter, StreamingQuery]:
    spark, latency_by_batch = lines.sparkSession, {}
    output_dir = new_temp_path(spark, "in-batches")
    start_time = time.time()

    def record_latency(batch_no: int) -> None:
        latency_by_batch[batch_no] = _millis_since(start_time)

    query = start_ingest(lines, output_dir, on_stored=record_latency)
    query.awaitTermination()
    histogram = Counter()
    for batch_no, event_count in (
        read_events(spark, output_dir).groupBy(BATCH_NO).count().collect()
    ):
        histogram[latency_by_batch[batch_no]] += event_count
    return histogram, query


def _run_per_record_mode(
    lines: DataFrame, process_row: Callable[[Row], None]
) -> tuple[Counter, StreamingQuery]:
    spark = lines.sparkSession
    histogram = spark.sparkContext.accumulator(Counter(), _HistogramAccumulatorParam())
    start_time = time.time()

    def process_and_record_latency(row: Row) -> None:
        process_row(row)
        if row[OUTPUT_COL] == ACCEPTED:
            histogram.add([_millis_since(start_time)])

    query = start_record_ingest(
        lines, new_temp_path(spark, "by-record"), process_and_record_latency
    )
    query.awaitTermination()
    return histogram.value, query


def _millis_since(start_time: float) -> int:
    """Return elapsed milliseconds, clamped to zero in case of clock skew.

    Rounding to four significant digits keeps the histogram small on long runs.
    """
    millis = max(0, int((time.time() - start_time) * 1000))
    return round(millis, 4 - len(str(millis)))


def _summarize_latencies(
    spark: SparkSession, mode: str, histogram: Counter, query: StreamingQuery
) -> DataFrame:
    schema = pa.schema({"ms": pa.float64(), "lines": pa.int64()})
    histogram_df = spark.createDataFrame(
        pa.table([[*histogram], [*histogram.values()]], schema=schema)
    )
    num_batches = query.lastProgress["batchId"] + 1 if histogram else 0
    return histogram_df.groupBy(F.lit(mode).alias("mode")).agg(
        F.sum("lines").alias("line_count"),
        F.lit(num_batches).cast("bigint").alias("batches"),
        F.min("ms").alias("min_ms"),
        (F.sum(F.col("ms") * F.col("lines")) / F.sum("lines")).alias("mean_ms"),
        F.percentile("ms", 0.5, F.col("lines")).alias("p50_ms"),
        F.percentile("ms", 0.99, F.col("lines")).alias("p99_ms"),
        F.max("ms").alias("max_ms"),
    )
