import os

import pytest

from lmstrail.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"
