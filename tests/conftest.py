"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ordersight.session import build_session, use_checkpoint_dir_if_unset


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ordersight-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="ordersight-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture
def scratch_dir() -> str:
    """A fresh folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="ordersight-test-")
