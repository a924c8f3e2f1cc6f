"""Shared fixtures: one local Spark session in UTC and the test data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from reelhouse.session import build_session

    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    s = build_session(
        "local[4]",
        app_name="reelhouse-tests",
        shuffle_partitions=4,
        extra={
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelhouse-case-")
