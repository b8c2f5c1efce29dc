import os
import tempfile

import pytest

from curio.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "curio-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="curio-test-warehouse-")})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curio-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="curio-test-")
