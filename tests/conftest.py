"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tillwatch.session import build_session
from tillwatch.sources.lakehouse import Lakehouse
from tillwatch.sources.scratch import CHECKPOINT_DIR_CONF

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        # All results are in UTC. Use a different zone to catch any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Lima",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lakehouse(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
