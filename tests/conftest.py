import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from pairwatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=8, app="pairwatch-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from pairwatch.plans.common import run_dir

    return run_dir(spark, "test")
