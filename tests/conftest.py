import os
import tempfile

import pytest

from tallyspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tallyspark-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def out_dir():
    """A new, empty folder path for one test's output (the folder itself does not exist yet)."""
    return os.path.join(tempfile.mkdtemp(prefix="tallyspark-test-"), "out")
