import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.sessions import (
    CLUSTER_LIKE_CONF,
    create_local_session,
    new_session_with_conf,
)
from tests.tables import write_tables
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that plans queries on small inputs as if they were large."""
    return new_session_with_conf(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
