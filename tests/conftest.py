from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from clickcredit.session import build_session, shared_work_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[*]", app_name="clickcredit-tests", shuffle_partitions=8)
    shared_work_dir(session)
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(test_data_dir: str) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(test_data_dir, "odd")


@pytest.fixture(scope="session")
def smallest_dir(test_data_dir: str) -> str:
    return os.path.join(test_data_dir, "sf0.001")
