"""Tests that rows are partially deduplicated before the shuffle to avoid skew from hot keys."""

from pyspark.sql import functions as F

from clickyard.operators.copies import deduplicate_by_id
from clickyard.sources.tables import stream_files
from clickyard.streaming.dedup import deduplicate_stream
from clickyard.streaming.runner import start_job
from tests.helpers import assert_same_rows, count_shuffled_rows


def create_skewed_df(spark):
    """Return ids 0 to 99 once each and id 100 nearly 20,000 times, across four partitions."""
    row_id = F.least("id", F.lit(100))
    return spark.range(0, 20_000, 1, 4).select(
        row_id.alias("id"), row_id.cast("string").alias("s")
    )


def test_batch_deduplicates_before_shuffle(spark):
    deduplicated_df = deduplicate_by_id(create_skewed_df(spark), "id")
    assert_same_rows(deduplicated_df, [(n, str(n)) for n in range(101)])
    assert count_shuffled_rows(deduplicated_df) == 104


def test_stream_deduplicates_before_shuffle(spark, tmp_path):
    skewed_df = create_skewed_df(spark)
    skewed_df.write.parquet(f"{tmp_path}/input")
    deduplicated_df = deduplicate_stream(
        stream_files(spark, f"{tmp_path}/input", skewed_df.schema), "id"
    )
    output_rows = []
    query = start_job(
        deduplicated_df,
        f"{tmp_path}/job",
        lambda batch, _: output_rows.extend(batch.collect()),
    )
    query.awaitTermination()
    assert sorted(output_rows) == [(n, str(n)) for n in range(101)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
