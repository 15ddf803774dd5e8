import os
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from quire.session import build_session, session_settings, clone_session
from tests.odd_tables import EdgeCaseTables, write_tables
from tests.support import FORCE_SPLIT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler: its overhead outweighs the gains on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def split_everything(spark):
    """Force the large-input code paths: disable broadcasts, use tiny blocks and treat every key as skewed."""
    with session_settings(spark, FORCE_SPLIT_CONF):
        yield


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTables(seed=7).build())


@pytest.fixture(scope="session")
def empty_data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table_sets(spark, data_dir, odd_data_dir, empty_data_dir):
    """Return a Spark session and input directory for each scenario that every job is tested against."""
    # PySpark starts the foreachBatch callback server lazily, which is not thread-safe, so start it up front.
    ensure_callback_server_started(spark.sparkContext._gateway)
    return {
        "sample tables": (clone_session(spark, {}), data_dir),
        "odd tables": (clone_session(spark, {}), odd_data_dir),
        "odd tables under the plans for large inputs": (
            clone_session(spark, FORCE_SPLIT_CONF),
            odd_data_dir,
        ),
        "empty tables": (clone_session(spark, {}), empty_data_dir),
    }
