import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from seatwise.session import apply_recommended_conf


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to the scale folders")
    return d


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="seatwise-case-")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seatwise-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("seatwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(s)
    yield s
    s.stop()
