"""List the data files visible to Spark's readers under a directory as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clickyard import folders
from clickyard.columns import parse_schema
from clickyard.functions.times import EPOCH, add_millis
from clickyard.sources.tables import FILE_LISTING, create_empty_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_data_files(
    spark: SparkSession, path: str, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data file in the ``file_listing`` schema, without opening any files.

    ``partition_keys`` must be empty or list all partition columns, which are returned as strings.
    Markers, checksums and empty files are excluded; use :mod:`clickyard.sources.inventory` to list
    those.
    """
    if partition_keys and not folders.list_partitions(spark, path):
        null_columns = dict.fromkeys(partition_keys, F.lit(None).cast("string"))
        return list_data_files(spark, path).withColumns(null_columns)
    if not folders.exists(spark, path):
        return create_empty_df(spark, parse_schema(FILE_LISTING.schema))
    schema = StructType.fromDDL(_BINARY_FILE_SCHEMA)
    for key in partition_keys:
        schema.add(key, StringType())
    reader = spark.read.format("binaryFile").schema(schema)
    files_df = reader.option("recursiveFileLookup", not partition_keys).load(path)
    if missing_keys := set(files_df.columns) - set(schema.names):
        raise ValueError(f"{path} is also partitioned by {sorted(missing_keys)}")
    return files_df.select(
        F.col("path").alias("file_path"),
        F.lit(path).alias("dataset"),
        F.col("length").alias("size_bytes"),
        add_millis(EPOCH, F.unix_millis("modificationTime")).alias("modified_at"),
        *partition_keys,
    )
