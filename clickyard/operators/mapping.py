"""Running an expensive Python UDF at full parallelism while writing few output files.

``coalesce(1)`` directly after a map is pipelined into the same stage, so the entire UDF runs in a
single task. Materializing the mapped rows first keeps the stages separate.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickyard.session import get_parallelism
from clickyard.sinks.layout import write_table
from clickyard.workspace import materialize, scratch_space


@dataclass(frozen=True)
class ShrinkReport:
    partitions_before: int
    partitions_after: int
    seconds: float


def repartition_and_map(
    df: DataFrame,
    output_column: str,
    func: Callable,
    return_type: str | DataType,
    input_columns: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``output_column`` as ``func(*input_columns)``, evaluated once per row across all cores.

    The input is always repartitioned into ``num_partitions`` (default: the session's parallelism),
    since a file with many splits can still have all its rows in one. Rows are sent to Python in
    Arrow batches.
    """
    df = df.repartition(num_partitions or get_parallelism(df.sparkSession))
    # Spark may evaluate a UDF more than once per row unless it is marked nondeterministic.
    map_udf = F.udf(
        func, return_type, useArrow=bool(input_columns)
    ).asNondeterministic()
    return df.withColumn(output_column, map_udf(*input_columns))


def write_with_file_limit(df: DataFrame, path: str, max_files: int = 1) -> ShrinkReport:
    """Compute ``df`` at its current parallelism, then write it to at most ``max_files`` files.

    The result is materialized first, so a failed write does not repeat the expensive computation.
    """
    start_time = time.perf_counter()
    with scratch_space(df.sparkSession):
        materialized_df = materialize(df.withColumn("_task", F.spark_partition_id()))
        partitions_before = materialized_df.agg(F.count_distinct("_task")).first()[0]
        coalesced_df = materialized_df.drop("_task").coalesce(max_files)
        write_table(coalesced_df, path)
        return ShrinkReport(
            partitions_before,
            coalesced_df.rdd.getNumPartitions(),
            time.perf_counter() - start_time,
        )
