import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vaultweave.session import DEFAULT_CONF


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset_dirs() -> list[str]:
    root = _data_root()
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("vaultweave-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="vaultweave-warehouse-"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder is shared by all tasks.
        scratch = tempfile.mkdtemp(prefix="vaultweave-test-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(params=dataset_dirs(), ids=lambda p: os.path.basename(p))
def base_dir(request) -> str:
    return request.param


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="vaultweave-run-")
