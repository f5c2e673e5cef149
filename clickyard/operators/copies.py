"""Row deduplication by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one arbitrary row per id. Rows with the same id must therefore be exact duplicates.

    Spark applies the window's first-row filter in each task before the shuffle, so an id with
    millions of duplicates shuffles only one row per task. On wide rows this is faster than
    ``distinct``, and a downstream join can reuse the partitioning by id.
    """
    row_number = F.row_number().over(Window.partitionBy(id_column).orderBy(id_column))
    return (
        df.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )
