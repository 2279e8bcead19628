import os
import tempfile

import pytest

from cairn.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cairn-tests-")
    session = build_session(
        master="local[4]", app_name="cairn-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": work,
               "spark.sql.streaming.checkpointLocation": os.path.join(work, "streams")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")
