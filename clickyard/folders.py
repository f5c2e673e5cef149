"""Folder operations on any file system Spark can access, via the Hadoop FileSystem API.

The library only ever deletes temporary folders created by this module.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 8


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the ``key=value`` partitions directly under a folder."""
    return [name for name in list_names(spark, folder) if "=" in name]


def list_partition_numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Return the values of the ``key=N`` partitions directly under a folder, in ascending order."""
    parts = (name.partition("=") for name in list_partitions(spark, folder))
    return sorted(int(value) for name, _, value in parts if name == key)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make the folder {folder}")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fails if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def run_in_parallel(names: Iterable[str], action: Callable[[str], None]) -> None:
    """Apply ``action`` to each name in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, names))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with scheme and host, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a folder under ``parent`` and delete it when the context exits."""
    folder = make_unique_path(parent, label)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application exits."""
    folder = make_unique_path(parent, label)
    make_folder(spark, folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
