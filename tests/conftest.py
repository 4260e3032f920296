import os
import tempfile

import pytest

from syncledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", spark__sql__shuffle__partitions="4")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="syncledger-case-")
