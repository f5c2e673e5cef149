"""Tests that jobs relying on cross-partition numbering stay correct when shuffle output is lost."""

import threading
from contextlib import contextmanager

import pytest

from clickyard.plans import (
    layout,
    layout_sql,
    numbering,
    numbering_sql,
    streams,
    streams_sql,
)
from clickyard.session import session_settings
from tests.helpers import assert_matches_sql


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output once partway through each job.

    Yields the ids of the affected jobs.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()
    affected_job_ids = set()

    def is_final_stage_in_progress(job_id: int) -> bool:
        job = status_tracker.getJobInfo(job_id)
        final_stage = (
            job
            and len(job.stageIds) > 1
            and status_tracker.getStageInfo(max(job.stageIds))
        )
        return (
            bool(final_stage)
            and 0 < final_stage.numCompletedTasks < final_stage.numTasks
        )

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            for job_id in filter(
                is_final_stage_in_progress,
                set(status_tracker.getActiveJobsIds()) - affected_job_ids,
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.add(job_id)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (numbering.event_time_sequence, numbering_sql.TIME_SEQUENCE),
        (numbering.running_purchase_total, numbering_sql.RUNNING_REVENUE),
        (layout.range_sorted_write, layout_sql.ID_RANGES),
        (layout.skew_capped_write, layout_sql.CAPPED_EVENT_GROUPS),
        (streams.stream_customer_totals, streams_sql.CUSTOMER_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_correct_after_shuffle_output_loss(spark, shop_dir, job, sql):
    multi_wave_settings = {
        "spark.sql.shuffle.partitions": str(8 * spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, multi_wave_settings), losing_shuffles(
        spark
    ) as affected_job_ids:
        assert_matches_sql(job(spark, shop_dir), sql, shop_dir)
    assert affected_job_ids
