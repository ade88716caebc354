from __future__ import annotations

import os

import pytest

from basketweave.cluster import build_session
from tests.warehouses import (
    empty_tables,
    edge_case_tables,
    sparse_tables,
    write_warehouse,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Retain enough executions for the tests to inspect the plan of every statement.
        "spark.sql.ui.retainedExecutions": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Results are defined in UTC, so use a large UTC offset to expose time zone bugs.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("basketweave-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_warehouse():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_warehouse():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def sparse_warehouse(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("sparse"), sparse_tables(seed=1))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), empty_tables())
