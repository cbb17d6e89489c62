import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir():
    """The path of a data folder below TEST_DATA_DIR by its name (sf0.001, sf0.01, sf0.1, odd)."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from hostlens.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="hostlens-tests")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
