import os

import pytest

from tests.awkward import write_edge_case_dataset
from tripmart.session import build_session

pytest.register_assert_rewrite("tests.comparison")


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone with daylight saving time, to expose time-zone-dependent logic."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Input directory with a few thousand trips."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    """Input directory with enough trips to test estimates and models."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Input directory of edge cases: boundary values, ties, duplicates and malformed text."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
