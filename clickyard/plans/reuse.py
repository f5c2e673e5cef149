"""Jobs that avoid recomputation: fully caching a table, and writing an expensive map to one file."""

import hashlib
import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.numbers import bucket_index
from clickyard.operators.holding import CacheReport, held_completely
from clickyard.operators.id_ranges import id_range_aggregates
from clickyard.operators.mapping import (
    ShrinkReport,
    repartition_and_map,
    write_with_file_limit,
)
from clickyard.session import register_module_by_value
from clickyard.sources.tables import ID_RECORDS, read_parquet_or_empty
from clickyard.workspace import new_temp_path, materialize

DIGEST_ROUNDS = 32

register_module_by_value(__name__)


def _print_report(report: CacheReport | ShrinkReport) -> None:
    print(report, file=sys.stderr)


def complete_cache_reuse(
    spark: SparkSession,
    data_dir: str,
    on_report: Callable[[CacheReport], None] = _print_report,
) -> DataFrame:
    """Cache the records once, then aggregate them overall, by slice and by bucket.

    ``on_report`` receives stats on the cached data and its size; the default prints to stderr.
    """
    groupings = {
        "all": F.lit(0),
        "slice": F.col("slice_id"),
        "bucket": bucket_index("id"),
    }
    with held_completely(ID_RECORDS.read(spark, data_dir)) as (records, cache_report):
        on_report(cache_report)
        reports = (
            records.groupBy(
                F.lit(name).alias("report"), group_key.cast("bigint").alias("group_id")
            ).agg(*id_range_aggregates(), F.count("note").alias("notes"))
            for name, group_key in groupings.items()
        )
        return materialize(reduce(DataFrame.unionByName, reports))


def costly_map_single_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_report: Callable[[ShrinkReport], None] = _print_report,
) -> DataFrame:
    """Compute an expensive digest of each record across all cores and write a single file.

    ``on_report`` receives the elapsed time and partition counts; the default prints to stderr.
    """
    output_dir = output_dir or new_temp_path(spark, "digests")
    records = ID_RECORDS.read(spark, data_dir).select("id", "note")
    mapped = repartition_and_map(
        records, "digest", stretched_digest, "string", records.columns
    )
    on_report(write_with_file_limit(mapped.select("id", "digest"), output_dir))
    return read_parquet_or_empty(spark, output_dir, "id bigint, digest string")


def stretched_digest(record_id: int, note: str | None) -> str:
    """Return an 8-character record digest, made deliberately slow by iterating SHA-256."""
    text = f"{record_id}:{note or ''}"
    for _ in range(DIGEST_ROUNDS):
        text = hashlib.sha256(text.encode()).hexdigest()
    return text[:8]
