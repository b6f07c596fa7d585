"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from parcelcast import limits
from parcelcast.session import build_session
from parcelcast.sources.run_folder import RunFolder
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use a non-UTC zone with DST transitions.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> RunFolder:
    return RunFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def large_data_plans(spark):
    """Lower every size threshold so that small inputs exercise the large-data code paths."""
    conf_overrides = {
        limits.BROADCAST_BYTES.setting: "0",
        limits.ROWS_PER_SORT.setting: "0",
        limits.INLINE_LEVEL_BYTES.setting: "0",
        limits.FILE_SPLIT_BYTES.setting: "100",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small data plan", "large data plan"])
def either_plan(request):
    """Run a test with both the small-data and the large-data plan."""
    if request.param == "large data plan":
        request.getfixturevalue("large_data_plans")
