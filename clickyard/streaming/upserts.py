"""A merge-on-read upsert table on plain Parquet, where each batch writes only its changed rows.

Batches are written to ``changes/batch_no=N``, and reads return the latest row for each key. To bound
read cost, changes are periodically compacted into ``snapshots/batch_no=N``. Directories older than
the latest snapshot are no longer read, and may be expired by the table's owner.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyard import folders
from clickyard.columns import parse_schema
from clickyard.sinks.layout import is_complete, write_gathered
from clickyard.sources.tables import create_empty_df
from clickyard.streaming.runner import BATCH_NO, append_batch

DELETED_COL = "deleted"


@dataclass(frozen=True)
class UpsertTable:
    """A table stored at ``path``, with the given ``schema`` and ``keys`` as its primary key."""

    path: str
    schema: str
    keys: Sequence[str]
    batches_per_snapshot: int = 50

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Insert or update one row per key; delete the keys whose ``deleted`` column is true."""
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, F.lit(False))
        append_batch(changes, batch_no, f"{self.path}/changes", write=write_gathered)

        spark = changes.sparkSession
        snapshot_path = self._folder("snapshots", batch_no)
        if (batch_no + 1) % self.batches_per_snapshot == 0 and not is_complete(
            spark, snapshot_path
        ):
            snapshot_df = self.read(spark).withColumn(DELETED_COL, F.lit(False))
            append_batch(snapshot_df, batch_no, f"{self.path}/snapshots")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        parsed_schema = parse_schema(self.schema)
        paths = self._current_folders(spark)
        if not paths:
            return create_empty_df(spark, parsed_schema)
        reader = spark.read.schema(f"{self.schema}, {DELETED_COL} boolean")
        versions = reader.option("recursiveFileLookup", True).parquet(*paths)
        if len(paths) > 1:
            batch_no = F.regexp_extract(
                "_metadata.file_path", rf"{BATCH_NO}=(\d+)/[^/]*$", 1
            )
            # Windows stay small: few directories are read, each with at most one row per key.
            latest_first = Window.partitionBy(*self.keys).orderBy(
                batch_no.cast("bigint").desc()
            )
            versions = versions.withColumn("_age", F.row_number().over(latest_first))
            versions = versions.filter(F.col("_age") == 1)
        return versions.filter(~F.col(DELETED_COL)).select(parsed_schema.names)

    def _folder(self, subdir: str, batch_no: int) -> str:
        return f"{self.path}/{subdir}/{BATCH_NO}={batch_no}"

    def _current_folders(self, spark: SparkSession) -> list[str]:
        """Return the paths of the latest snapshot, if any, and the changes committed after it.

        Batch numbers are consecutive, so the full change history never needs to be listed.
        """
        latest_snapshot = folders.list_partition_numbers(
            spark, f"{self.path}/snapshots", BATCH_NO
        )[-1:]
        candidate_paths = (
            self._folder("changes", n)
            for n in count(max(latest_snapshot, default=-1) + 1)
        )
        change_paths = takewhile(partial(is_complete, spark), candidate_paths)
        return [*(self._folder("snapshots", n) for n in latest_snapshot), *change_paths]
