"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from skytally.session import get_or_create_session
from skytally.sinks.datasets import FolderDataset
from tests.building import write_data_folder
from tests.cramped import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -Xmn1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("skytally tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def dataset(spark, tmp_path) -> FolderDataset:
    return FolderDataset(spark, str(tmp_path / "dataset"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with four and a half years of realistic reports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def cramped_dir(tmp_path_factory) -> str:
    """Data directory with a few months of edge cases: frequent nulls, ties, duplicates and boundary values."""
    return write_data_folder(
        tmp_path_factory.mktemp("cramped"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with header-only lookup files and no flights."""
    lookup_files = [
        {"path": f"raw/{name}.csv", "content": "Code,Description\n"}
        for name in ("airlines", "airports")
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), lookup_files=lookup_files
    )


@pytest.fixture(params=["sample", "cramped", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
