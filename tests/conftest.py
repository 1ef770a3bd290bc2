"""Shared fixtures for the Spark session, warehouse and test data directories."""

import pytest

from loadwarden.session import build_session
from loadwarden.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # The C1 JIT compiler and small memory pages speed up the suite's thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house", Warehouse.scratch(spark).name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in generate_edge_case_tables(seed=1)}
    )
