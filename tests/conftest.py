from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from oddspend.session import build_session, clone_session
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.sessions import TIGHT_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The test tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Allow two attempts per task so that tests can fail the first and exercise retries.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """Return a session with limits low enough that a few hundred rows are partitioned as billions would be."""
    return clone_session(spark, TIGHT_LIMITS)


@pytest.fixture(params=["spark", "tight_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_tables(sample_tables) -> str:
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_tables) -> str:
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
