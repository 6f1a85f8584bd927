"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from featurelab.operators.skew import MIN_CHUNK_ROWS_CONF
from featurelab.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# The tables are too small for the optimizing JIT compiler or a concurrent GC to pay off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour UTC offset and DST expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Low enough that hot keys in the test tables are split, as they would be on a cluster.
        MIN_CHUNK_ROWS_CONF: "1000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest provided dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of a provided dataset with enough rows for statistical checks."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """The edge-case records written to `awkward_dir`, keyed by table name."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    """Directory of small tables with nulls, duplicates, ties, extreme values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override session configs for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
