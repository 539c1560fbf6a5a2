import os
import tempfile
import uuid

import pytest

from lapse.session import STORE_CONF, build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="lapse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared = ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # A fresh feature store for every test session, so no snapshot of an earlier run is reused.
    session.conf.set(STORE_CONF, f"{shared}/test-store-{uuid.uuid4().hex}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
