"""Tests for intermediate table storage, cleanup and session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from clickyard.session import session_settings, get_shuffle_settings
from clickyard.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_space,
    get_shared_dir,
)


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session_without_shared_dir(master))


def test_local_session_gets_default_checkpoint_dir():
    session = mock_session_without_shared_dir("local[4]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_space_removes_only_tables_created_in_its_scope(spark):
    existing_df = materialize(spark.range(5))
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with scratch_space(spark):
        assert materialize(existing_df).count() == 5
    assert (
        set(Path(get_shared_dir(spark)).iterdir()) == paths_before
        and existing_df.count() == 5
    )


def test_session_settings_are_restored_after_error(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), session_settings(
        spark, {configured_key: "3", unset_key: "3"}
    ):
        raise KeyError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    assert get_shuffle_settings(spark, 1 << 40) == {partitions_key: "8"}
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(partitions_key)
    assert get_shuffle_settings(unconfigured_session, 1 << 40) == {
        partitions_key: "8192"
    }
    assert get_shuffle_settings(unconfigured_session, 0) == {
        partitions_key: str(spark.sparkContext.defaultParallelism)
    }
