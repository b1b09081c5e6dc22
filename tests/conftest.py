import os
import tempfile

import pytest

from roostlake.session import get_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="roostlake-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
