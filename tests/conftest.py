import os
import tempfile

import pytest

from tessera.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_ROOT}/odd"
