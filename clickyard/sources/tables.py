"""The shop's source tables, with explicit schemas and batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickyard import folders
from clickyard.columns import parse_schema, named
from clickyard.session import BYTES_PER_TASK, get_parallelism

# By default the file source silently skips files more than a week older than the latest one it has
# seen, which would drop backfill files moved into the directory.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` inside a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_files(spark, self.path(data_dir), self.schema)


FEED_LINES = Table(
    "feed_lines",
    "line_id bigint, connection_id bigint, received_at timestamp_ntz, line string",
)
SHOP_EVENTS = Table(
    "shop_events",
    "event_id bigint, ts timestamp_ntz, customer_id string, event_type string, "
    "product_id string, price double, logged_at timestamp_ntz",
)
ID_RECORDS = Table("id_records", "id bigint, slice_id bigint, note string")
JSON_MESSAGES = Table(
    "json_messages",
    "message_id bigint, producer string, received_at timestamp_ntz, payload string",
)
FILE_LISTING = Table(
    "file_listing",
    "file_path string, dataset string, size_bytes bigint, modified_at timestamp_ntz",
)
SINK_LOG = Table(
    "sink_log", "line_id bigint, run_id bigint, processing_duration double"
)
STREAM_RUNS = Table(
    "stream_runs",
    "run_id bigint, engine string, started_at timestamp_ntz, stopped_at timestamp_ntz",
)
TABLES = (
    FEED_LINES,
    SHOP_EVENTS,
    ID_RECORDS,
    JSON_MESSAGES,
    FILE_LISTING,
    SINK_LOG,
    STREAM_RUNS,
)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch, sized for one full wave of tasks."""
    return BYTES_PER_TASK * get_parallelism(spark)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from a directory; ``path`` may also be a single file.

    Micro-batch size is capped, so a large backlog is split across multiple batches.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the given Parquet columns, or return an empty DataFrame if ``path`` does not exist."""
    parsed_schema = parse_schema(schema)
    if not folders.exists(spark, path):
        return create_empty_df(spark, parsed_schema)
    return (
        spark.read.schema(parsed_schema)
        .parquet(path)
        .select(*map(named, parsed_schema.names))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this needs no Python worker."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)
