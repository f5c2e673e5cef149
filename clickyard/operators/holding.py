"""DataFrame reuse: eager caching for speed and snapshots for isolation.

``cache()`` is lazy and stores only the partitions that the first action reads, so after a preview
most of a table is read later, possibly after the source has changed. Even a fully cached table is
recomputed from its source on executor loss. Only a snapshot is isolated from source changes.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_CACHE_ATTEMPTS = 3
_REPORT_WAIT_SECONDS = 10


@dataclass(frozen=True)
class CacheReport:
    held_partitions: int
    total_partitions: int
    memory_bytes: int
    disk_bytes: int

    @property
    def complete(self) -> bool:
        return self.held_partitions == self.total_partitions


@contextmanager
def held_completely(rows: DataFrame) -> Iterator[tuple[DataFrame, CacheReport]]:
    """Eagerly cache ``rows``, verify that every partition is cached, and uncache on exit.

    Yields the cached DataFrame and a report of its storage usage. Partitions that do not fit in
    memory spill to disk.
    """
    spark = rows.sparkSession
    view_name = f"held_{uuid.uuid4().hex}"
    # Spark shares one cache entry among equivalent plans. A no-op filter makes this plan unique,
    # so uncaching it cannot evict data cached elsewhere in the application.
    rows.filter(F.lit(view_name).isNotNull()).createTempView(view_name)
    try:
        spark.catalog.cacheTable(view_name)
        report = _fill_cache(spark, view_name)
        yield spark.table(view_name), report
    finally:
        spark.catalog.uncacheTable(view_name)
        spark.catalog.dropTempView(view_name)


def get_cache_report(spark: SparkSession, table_name: str) -> CacheReport | None:
    """Return storage stats for a table passed to ``catalog.cacheTable``; None if nothing is cached."""
    for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo():
        if rdd_info.name() == f"In-memory table {table_name}":
            return CacheReport(
                rdd_info.numCachedPartitions(),
                rdd_info.numPartitions(),
                rdd_info.memSize(),
                rdd_info.diskSize(),
            )
    return None


def take_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Eagerly write ``rows`` to ``path`` and return a DataFrame that reads from it.

    Snapshots are write-once: this fails if ``path`` exists.
    """
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fill_cache(spark: SparkSession, table_name: str) -> CacheReport:
    """Populate the cache with a full scan, retrying if partitions are lost with an executor."""
    for _ in range(_MAX_CACHE_ATTEMPTS):
        row_count = spark.table(table_name).count()
        deadline = time.monotonic() + _REPORT_WAIT_SECONDS
        # Executors report their blocks asynchronously, so storage stats can lag behind the scan.
        while time.monotonic() < deadline:
            report = get_cache_report(spark, table_name)
            if report is None and row_count == 0:
                return CacheReport(0, 0, 0, 0)
            if report and report.complete:
                return report
            time.sleep(0.02)
    raise RuntimeError(
        f"could not hold all partitions: {get_cache_report(spark, table_name)}"
    )
