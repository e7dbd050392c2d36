import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from ledgerlake.session import build_session
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    session = build_session("ledgerlake-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def run_dir(spark):
    from ledgerlake.session import new_run_dir
    return new_run_dir(spark, "test")
