"""Route valid rows to a table and invalid rows to quarantine in a single pass over the input.

Both outputs are partitions of the same write, ``output=accepted`` and ``output=quarantine``.
They are committed together, and the input is parsed once instead of once per output. Each can be
read as a standalone table, in which columns specific to the other output are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.columns import parse_schema
from clickyard.operators.feed import EVENT_SCHEMA, REJECTED_SCHEMA
from clickyard.session import get_parallelism
from clickyard.sinks.layout import write_aligned
from clickyard.sources.tables import read_parquet_or_empty

OUTPUT_COL = "output"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def route_rows(
    df: DataFrame,
    is_valid: Column,
    accepted_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Label each row with its output and null out columns specific to the other output.

    Partition the result by ``OUTPUT_COL`` when writing.
    """

    def mask_column(name: str) -> Column:
        if name in accepted_columns and name in quarantine_columns:
            return F.col(name)
        target_output = ACCEPTED if name in accepted_columns else QUARANTINE
        return F.when(F.col(OUTPUT_COL) == target_output, F.col(name)).alias(name)

    labelled_df = df.withColumn(
        OUTPUT_COL, F.when(is_valid, ACCEPTED).otherwise(QUARANTINE)
    )
    column_names = dict.fromkeys([*accepted_columns, *quarantine_columns])
    return labelled_df.select(OUTPUT_COL, *map(mask_column, column_names))


def route_feed(
    parsed_df: DataFrame, *extra_columns: str, in_both: Sequence[str] = ()
) -> DataFrame:
    """Route parsed feed lines. Valid rows keep the event columns and any ``extra_columns``."""
    event_columns = [*parse_schema(EVENT_SCHEMA).names, *extra_columns, *in_both]
    rejected_columns = [*parse_schema(REJECTED_SCHEMA).names, *in_both]
    return route_rows(parsed_df, F.isnull("reason"), event_columns, rejected_columns)


def write_routed(
    routed_df: DataFrame, path: str, key: str, files_per_folder: int = 1
) -> None:
    """Write accepted rows partitioned by ``key``, spreading quarantined rows across all tasks."""
    num_tasks = get_parallelism(routed_df.sparkSession)
    num_files = F.when(F.col(OUTPUT_COL) == QUARANTINE, num_tasks).otherwise(
        files_per_folder
    )
    write_aligned(routed_df, path, [OUTPUT_COL, key], num_files)


def accepted_path(path: str) -> str:
    return f"{path}/{OUTPUT_COL}={ACCEPTED}"


def quarantine_path(path: str) -> str:
    return f"{path}/{OUTPUT_COL}={QUARANTINE}"


def reconcile_row_counts(spark: SparkSession, path: str, input_count: int) -> None:
    """Raise if the combined row count of both written outputs differs from ``input_count``."""
    output_count = read_parquet_or_empty(spark, path, f"{OUTPUT_COL} string").count()
    if output_count != input_count:
        raise RuntimeError(
            f"{path} holds {output_count} rows, but the input had {input_count}"
        )
