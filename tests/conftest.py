"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlint.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="ledgerlint-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="ledgerlint-tests-")
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
