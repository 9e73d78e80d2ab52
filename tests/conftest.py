import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))



def data_root(sf: str) -> str:
    """Folder of one snapshot scale under TEST_DATA_DIR (required)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    from ebbtide.session import get_session

    session = get_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.001")
