import os
import tempfile

import pytest

from claimsight.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimsight-test-")
    session = build_session("local[4]", "claimsight-tests", 8,
                            {"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="claimsight-run-")


@pytest.fixture(scope="session")
def data_root_dir():
    return data_root()
