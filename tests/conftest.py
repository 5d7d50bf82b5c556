import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pricetide.session import build_session

    scratch = tempfile.mkdtemp(prefix="pricetide-tests-")
    session = build_session("local[*]", shuffle_partitions=8, **{"spark.checkpoint.dir": f"{scratch}/ckpt"})
    session.sparkContext.setCheckpointDir(f"{scratch}/ckpt")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
