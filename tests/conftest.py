"""Shared fixtures: one local session in a non-UTC zone, and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from docfold.session import build_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    # A session zone far from UTC: every result must be the same as in UTC.
    session = build_session(
        "local[*]",
        extra={
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="docfold-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="docfold-case-")
