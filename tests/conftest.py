import os
from pathlib import Path
from uuid import uuid4

import pytest

from shiftproof.retries import RetryPolicy
from shiftproof.session import build_session
from shiftproof.sources.jdbc import Database
from shiftproof.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark):
    """Return an empty in-memory Derby database embedded in the Spark JVM; no server is needed."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return Database(spark, url, retries=RetryPolicy(first_pause_sec=0))


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=240)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)
