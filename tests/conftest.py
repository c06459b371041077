"""Fixtures shared by all tests."""

import os

import pytest

from starloom import LandingZone, Warehouse, build_session
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one task retry and a non-UTC time zone to catch time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshots sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_snapshot(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_snapshot(data_root):
    """Return the path of a snapshot large enough to evaluate estimates and models."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(values):
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
