import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from chartlake.session import local_session

    return local_session(cores="*", shuffle_partitions=8, app="chartlake-tests")


@pytest.fixture(scope="session")
def spark():
    s = _session()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, *cols):
    """Sorted plain tuples of the chosen columns, for order-free comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)
