import os
import time
from pathlib import Path

import pytest

from gustline.operators import skew
from gustline.queries import inputs
from gustline.session import build_session
from gustline.sources.warehouse import Warehouse
from tests import odd_fleet

# Spark interprets the tests' naive datetimes in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Set Spark session options for the duration of one test."""
    keys = []

    def set_option(key, value):
        keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture(params=["ordinary", "hot"])
def any_skew(request, set_conf):
    """Run a test twice: with no hot keys, and treating any key with more than two rows as hot."""
    if request.param == "hot":
        set_conf(skew.MAX_KEY_ROWS, 2)


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory) -> Path:
    return odd_fleet.write_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def flooded_archive(odd_archive, set_conf) -> Path:
    """Return the edge-case archive with its high-volume turbine treated as a hot key.

    This exercises both the regular and the skew-handling path of every operator.
    """
    set_conf(skew.MAX_KEY_ROWS, odd_fleet.HOT_KEY_THRESHOLD)
    return odd_archive


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def query_warehouse(warehouse, monkeypatch) -> Warehouse:
    """Patch the queries to write to a shared warehouse that the test can inspect."""
    monkeypatch.setattr(inputs, "new_warehouse", lambda spark: warehouse)
    return warehouse
