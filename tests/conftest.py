import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from relgate.session import build_session

    folder = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="relgate-tests-")}
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="4g", **folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from relgate.session import run_dir

    return run_dir(spark, "test")
