"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from quarterlight.operators.skew import HOT_KEY_ROWS_SETTING
from quarterlight.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

# Force small inputs through the code paths used for large, skewed tables.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quarterlight tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=2, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_of(tmp_path_factory):
    """Return a factory that writes tables to a new data directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
