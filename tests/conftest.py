"""Shared fixtures: one local Spark session per test run and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from solstice.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="solstice-tests")
    # Tests run locally, so their job outputs go to a fresh temporary folder.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="solstice-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
