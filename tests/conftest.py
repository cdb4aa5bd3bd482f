import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.inputs import make_edge_case_tables, write_tables
from textkin.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("textkin-tests", "local[8,2]", **settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def odd_output(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Shared output directory that lets jobs on ``odd_data`` reuse intermediate stages."""
    return str(tmp_path_factory.mktemp("odd_output"))


@pytest.fixture(scope="session")
def typical_data() -> str:
    """Corpus of a few thousand documents with a realistic term distribution."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def typical_output(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("typical_output"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator:
    """Override Spark session config for one test and restore it on teardown."""
    previous_values = []

    def override_conf(key: str, value: object) -> None:
        previous_values.append((key, spark.conf.get(key)))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(previous_values):
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf) -> None:
    """Disable partition coalescing and shrink Arrow batches so small inputs are split like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
