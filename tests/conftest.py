"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd (a small copy of the
tables with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from lotsight.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", app_name="lotsight-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    return f"{data_dir}/odd"
