import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from gridlake.session import build_session

    session = build_session(
        "gridlake-tests", master="local[*]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys."""
    import os

    folder = data_root() + "/" + request.param
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder
