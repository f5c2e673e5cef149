import os
from pathlib import Path

import pytest

from clickyard.session import build_session
from clickyard.sources.tables import TABLES
from tests.awkward import write_edge_case_tables
from tests.helpers import append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session with eight task slots and one retry per task.

    Uses a non-UTC time zone, since results must not depend on the session time zone.
    """
    session = build_session(
        {
            "spark.master": "local[8,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing one month of shop data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_to_table(directory, table, [])
    return str(directory)


@pytest.fixture(params=["shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
