import os
import tempfile

import pytest

from homeledger.session import build_session

from .compare import duck_connection


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="homeledger-test-", dir="/tmp")
    session = build_session(
        master="local[8]", app_name="homeledger-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch + "/checkpoints",
              "homeledger.output.dir": scratch + "/output",
              "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_connection(folder)
        return cache[folder]
    return get


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="homeledger-case-", dir="/tmp")
