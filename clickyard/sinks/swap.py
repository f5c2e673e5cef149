"""Crash-safe replacement of an entire output or some of its partitions.

Spark's overwrite mode deletes before it writes: a failed job leaves no data, and a mistyped path
is wiped. This module stages new files next to the output, in ``<output>.changes/<change>``, and
renames them into place once they are complete. The swap takes several renames, so a marker in
``<output>.changes/_pending`` first records that the change is ready to commit. Until the marker
exists the output is untouched; once it does, the next writer completes any remaining renames.

Nothing is deleted. Replaced data is moved to ``<output>.changes/<change>/old``, so a change can be
rolled back for as long as that backup is retained. Requires a single writer per output at a time
and a file system with atomic directory renames.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from clickyard import folders

_PENDING = "_pending"
# Staging subdirectories for full-output and partition-level replacements.
_WHOLE, _FOLDERS = "whole", "folders"


def changes_path(output: str) -> str:
    return f"{output.rstrip('/')}.changes"


@contextmanager
def replacing_output(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield an empty path to write to. Its contents replace ``output`` if the block succeeds."""
    recover_pending_swap(spark, output)
    if folders.list_names(spark, output):
        yield from _stage_and_commit(spark, output, _WHOLE)
    else:
        yield output


@contextmanager
def replacing_folders(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path whose partitions are committed to ``table`` if the block succeeds."""
    yield from _stage_and_commit(spark, table, _FOLDERS)


def recover_pending_swap(spark: SparkSession, output: str) -> None:
    """Complete any interrupted swap. Writers call this before reading the output."""
    for change_id in folders.list_names(spark, f"{changes_path(output)}/{_PENDING}"):
        _commit_swap(spark, output, change_id)


def _stage_and_commit(spark: SparkSession, output: str, scope: str) -> Iterator[str]:
    change_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    yield f"{changes_path(output)}/{change_id}/{scope}"
    folders.create_marker_file(spark, f"{changes_path(output)}/{_PENDING}/{change_id}")
    _commit_swap(spark, output, change_id)


def _commit_swap(spark: SparkSession, output: str, change_id: str) -> None:
    """Move staged data into place. On retry, each step is either safe to repeat or skipped."""
    change_dir = f"{changes_path(output)}/{change_id}"

    def swap_in(scope: str, subpath: str = "") -> None:
        if folders.exists(spark, output + subpath):
            folders.move(spark, output + subpath, f"{change_dir}/old{subpath}")
        folders.move(spark, f"{change_dir}/{scope}{subpath}", output + subpath)

    if folders.exists(spark, f"{change_dir}/{_WHOLE}"):
        swap_in(_WHOLE)
    staged_partitions = folders.list_partitions(spark, f"{change_dir}/{_FOLDERS}")
    folders.run_in_parallel(
        staged_partitions, lambda partition: swap_in(_FOLDERS, f"/{partition}")
    )
    folders.move(
        spark, f"{changes_path(output)}/{_PENDING}/{change_id}", f"{change_dir}/_DONE"
    )
    spark.catalog.refreshByPath(output)
