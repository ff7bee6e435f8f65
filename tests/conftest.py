import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendlake.jobs.ingest import IngestPaths
from spendlake.session import build_session
from tests.support import CLUSTER_LIKE_SETTINGS, settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", help="folder below TEST_DATA_DIR on which plans are checked"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables") or "sf0.001"
    )


@pytest.fixture(scope="session")
def training_dir(pytestconfig: pytest.Config) -> str:
    """Return the path to a dataset with enough events to train a model."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables") or "sf0.01"
    )


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def paths(tmp_path: Path) -> IngestPaths:
    return IngestPaths.under(str(tmp_path / "lake"))
