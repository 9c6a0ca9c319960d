import os
import tempfile

import pytest

from tarmac.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-", dir="/tmp")
    session = build_session("local[*]", app_name="tarmac-tests", shuffle_partitions=8, extra={
        "spark.driver.memory": "8g",
        "spark.tarmac.output.dir": f"{scratch}/out",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
