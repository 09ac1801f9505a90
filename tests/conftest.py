from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from clickloom.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session tuned for many small jobs. Its non-UTC time zone must not affect any result."""
    session = build_session(
        "clickloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def in_background(spark):
    """Run ``func(session, ...)`` in a thread and return its future. Small jobs mostly wait, so they overlap well."""
    pool = ThreadPoolExecutor(4)
    yield lambda func, *args: pool.submit(func, spark.newSession(), *args)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tiny, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, models_from=tiny)
    return str(data_dir)
