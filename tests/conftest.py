"""Shared fixtures: one local SparkSession and new folders for files."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyframe.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyframe-test-")
    session = get_session(
        "local[4]",
        app_name="tallyframe-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="tallyframe-run-")
