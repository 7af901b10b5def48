import os
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    assert os.environ.get("TEST_DATA_DIR"), "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    session = build_session("local[4]", 4, app_name="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-ckpt-"))
    yield session
