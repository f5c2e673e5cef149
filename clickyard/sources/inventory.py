"""Recursive file listing, distributed across executors.

Spark's own listing omits markers, checksums, empty files and everything under ``_temporary``, but
these all consume NameNode memory. Tasks therefore query storage directly through Arrow's file
systems: local and mounted disks, HDFS (with Hadoop's native library), S3, GCS and Azure.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickyard import folders
from clickyard.columns import parse_schema
from clickyard.session import register_module_by_value, get_parallelism
from clickyard.sources.tables import FILE_LISTING
from clickyard.workspace import materialize

_ROWS_PER_BATCH = 10_000

register_module_by_value(__name__)


def list_all_files(
    spark: SparkSession, roots: Sequence[str], max_dirs_per_step: int = 1000
) -> DataFrame:
    """Recursively list files in the ``file_listing`` schema, with each file's root as ``dataset``.

    From each assigned directory, a task lists up to ``max_dirs_per_step`` directories breadth
    first. Unvisited ones are redistributed, so even a single large subtree is listed in parallel.
    No files are opened. Files deleted during the listing are skipped, but a missing root raises.
    """
    if missing_roots := [root for root in roots if not folders.exists(spark, root)]:
        raise FileNotFoundError(", ".join(missing_roots))
    root_rows = [
        {"file_path": folders.qualify_path(spark, root), "dataset": root}
        for root in {*roots}
    ]
    schema = parse_schema(f"{FILE_LISTING.schema}, is_folder boolean")
    arrow_schema = to_arrow_schema(schema)
    pending_df = spark.createDataFrame(
        pa.Table.from_pylist(root_rows, arrow_schema), schema
    )

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_dirs = (start_dir for batch in batches for start_dir in batch.to_pylist())
        rows = (
            row
            for start_dir in start_dirs
            for row in _walk_directory(start_dir, max_dirs_per_step)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    step_dfs = []
    while not step_dfs or not pending_df.isEmpty():
        repartitioned_df = pending_df.repartition(get_parallelism(spark), "file_path")
        step_dfs.append(
            materialize(repartitioned_df.mapInArrow(walk_directories, schema))
        )
        pending_df = step_dfs[-1].filter("is_folder")
    return (
        reduce(DataFrame.union, step_dfs).filter(~F.col("is_folder")).drop("is_folder")
    )


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, host, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", qualified_path
    ).groups("")
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host}/"
    )
    return filesystem, bucket.rstrip("/") + path


def _walk_directory(start_dir: dict, max_dirs: int) -> Iterator[dict]:
    """Yield files from up to ``max_dirs`` directories, followed by the unvisited directories."""
    filesystem, base_path = resolve_filesystem(start_dir["file_path"])

    def build_row(path: str, **metadata) -> dict:
        relative_path = path[len(base_path) :].lstrip("/")
        qualified_path = f"{start_dir['file_path'].rstrip('/')}/{relative_path}"
        return {
            "file_path": qualified_path,
            "dataset": start_dir["dataset"],
            **metadata,
        }

    pending_dirs = deque([base_path])
    while pending_dirs and max_dirs:
        max_dirs -= 1
        for entry in filesystem.get_file_info(
            fs.FileSelector(pending_dirs.popleft(), True)
        ):
            if entry.type == fs.FileType.Directory:
                pending_dirs.append(entry.path)
            elif entry.type == fs.FileType.File:
                mtime_micros = entry.mtime_ns // 1000
                yield build_row(
                    entry.path,
                    size_bytes=entry.size,
                    modified_at=mtime_micros,
                    is_folder=False,
                )
    yield from (build_row(dir_path, is_folder=True) for dir_path in pending_dirs)
