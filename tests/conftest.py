import os
import tempfile

import pytest

from paymart.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    # Folder holding sf0.001, sf0.01 and sf0.1; no default on purpose.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paymart-tests-")
    session = build_session(
        master="local[8]",
        app_name="paymart-tests",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{scratch}/checkpoints")
    sc.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
