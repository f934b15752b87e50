import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tillstream.session import build_session
    ckpt = tempfile.mkdtemp(prefix="tillstream-test-")
    s = build_session("local[8]", shuffle_partitions=8, extra={
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def data_root_sample() -> str:
    return str(data_root() / "sf0.001")
