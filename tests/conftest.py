import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("idweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        # Tests run on one machine, so a local folder can stand in for the shared one.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="idweave-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="idweave-test-")
