import os
import tempfile
import time

# Collected timestamps are naive, in the process zone; compare them in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from parcelgrid.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("parcelgrid-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelgrid-ckpt-"))
    yield session
