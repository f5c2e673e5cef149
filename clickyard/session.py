"""Helpers for building a SparkSession and reading or temporarily overriding its settings."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Target input size per task, in compressed bytes on disk.
BYTES_PER_TASK = 128 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill to disk.
_MAX_SHUFFLE_PARTITIONS = 50_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a UTC session. Master, memory and shuffle partitions are left to the launcher."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # With many shuffle partitions Spark reports only average block sizes, which hides skew.
        "spark.shuffle.accurateBlockSkewedFactor": "2",
        # Recording a Python call site for every column triples the time it takes to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("clickyard")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count, with a minimum of one partition per core."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    shuffle_partitions = int(aqe_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale shuffle partitions to the input size, unless explicitly set."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // BYTES_PER_TASK
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, str(min(num_partitions, _MAX_SHUFFLE_PARTITIONS))
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
