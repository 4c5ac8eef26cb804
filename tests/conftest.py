"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from ledgersift.session import build_session, configured
from ledgersift.sources.tables import read_transactions
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a factory that writes transactions and any other tables to a new data directory."""

    def make_data_dir(rows, **other_tables):
        return write_tables(
            tmp_path_factory.mktemp("data"), {"bank_txns": rows, **other_tables}
        )

    return make_data_dir


@pytest.fixture(scope="session")
def table_of(spark, folder_of):
    """Return a factory that builds a DataFrame from transaction rows."""
    return lambda rows: read_transactions(spark, folder_of(rows))


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield
