import os

import pytest


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables by scale."""
    return os.environ["TEST_DATA_DIR"]
