"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickyard import folders
from clickyard.session import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Most intermediate tables are sorted, so Parquet's delta encodings make them much smaller.
# Compatibility is not a concern because these files have no external readers.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Once a DataFrame is materialized, its upstream shuffle files are never read again. Without eager
# cleanup, they would fill the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_application_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    local_temp_dir = f"file:{tempfile.gettempdir()}"
    sc.setCheckpointDir(folders.make_temp_folder(spark, local_temp_dir, "clickyard"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, scoped to the active scratch space or application."""
    return folders.make_unique_path(_get_workspace_dir(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and return a DataFrame over the copy.

    Like ``checkpoint()``, this truncates the lineage and prevents recomputation. Using Parquet
    also enables column pruning in later passes and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "rows")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_DELTA_ENCODING_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames created inside the block must be consumed before it exits.
    """
    with folders.temporary_folder(
        spark, _get_workspace_dir(spark), "scratch"
    ) as scratch_dir:
        token = _scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def _get_workspace_dir(spark: SparkSession) -> str:
    return _scratch_dir.get() or _get_application_dir(spark)


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        _application_dirs[shared_dir] = folders.make_temp_folder(
            spark, shared_dir, "clickyard"
        )
    return _application_dirs[shared_dir]
