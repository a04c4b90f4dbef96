import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from cleanroom import build_session

    scratch = tempfile.mkdtemp(prefix="cleanroom-tests-")
    session = build_session(
        "local[4]",
        app="cleanroom-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"file:{scratch}/checkpoints",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"file:{scratch}/checkpoints")
    yield session


@pytest.fixture
def tmp_out(tmp_path):
    return f"file:{tmp_path}"


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
