import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from agrolens.session import build_session

    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_dirs(data_dir: str, names=("sf0.001", "sf0.01", "odd")):
    return [os.path.join(data_dir, n) for n in names if os.path.isdir(os.path.join(data_dir, n))]
