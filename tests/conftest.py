"""Shared Spark session for the tests: local, UTC, small shuffles, and a
scratch checkpoint folder of its own (a cluster names a shared one)."""

from __future__ import annotations

import tempfile

import pytest

from flowtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("flowtally-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's tables and checkpoints."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
