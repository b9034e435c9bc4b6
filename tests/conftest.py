"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cartwake.session import build_session
from tests.helpers import ConcurrentCaseRunner
from tests.shops import generate_messy_shop, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone far from UTC and with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_shop(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side():
    with ConcurrentCaseRunner() as runner:
        yield runner


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
