"""Shared test fixtures: a local Spark session and directories of sample extracts."""

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests.helpers import AT_SCALE_SETTINGS, settings
from tests.small_delivery import write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def deliver(tmp_path_factory):
    """Provide a factory that writes a new copy of the sample delivery and returns its path.

    The factory accepts optional `changes` to apply to the copy.
    """
    return lambda changes=None: write_delivery(
        tmp_path_factory.mktemp("delivery"), changes
    )


@pytest.fixture
def at_scale(spark):
    """Run a test with `AT_SCALE_SETTINGS` applied."""
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test once with the default settings and once with the `at_scale` fixture."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
