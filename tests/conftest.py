import os
import tempfile

import pytest

from splitledger.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="splitledger-tests-")
    session = build_session(
        master="local[4]", app_name="splitledger-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
