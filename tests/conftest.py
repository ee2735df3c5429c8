"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the ``odd``
set with nulls, repeated rows and repeated keys) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from enrollkit.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="enrollkit-test-")
    session = build_session(
        "enrollkit-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(folder, "checkpoints"),
              "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder per test."""
    return tempfile.mkdtemp(prefix="enrollkit-case-")
