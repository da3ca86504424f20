"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meancross.operators.segments import MIN_SEGMENT_ROWS_CONF
from meancross.session import local_session
from tests import made_up


@pytest.fixture(scope="session")
def default_spark() -> Iterator[SparkSession]:
    """Yield a Spark session with the library's default configuration."""
    session = local_session(cores=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(default_spark: SparkSession) -> SparkSession:
    """Return a session that exposes edge cases by using a non-UTC time zone and segmenting even tiny series."""
    session = default_spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set(MIN_SEGMENT_ROWS_CONF, "1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the data directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small, skewed tables with edge-case rows."""
    return made_up.write_tables(
        made_up.generate_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return made_up.write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
