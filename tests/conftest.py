import os
import tempfile

import pytest

from fleetlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    spark = local_session(
        cores="*",
        shuffle_partitions=8,
        app_name="fleetlens-tests",
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
