import os
import tempfile

import pytest

from tickvault.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="tickvault-tests", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local folder stands in for the shared one.
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tickvault-test-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(spark):
    from tickvault.session import run_dir
    return run_dir(spark, "test")
