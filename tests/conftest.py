import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from tests.support import awkward
from tests.support.faults import FailingStorage
from tests.support.samples import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes any step that treats a naive timestamp as local time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive_of(tmp_path):
    """Return a factory that writes the given tables as an archive and returns its path."""
    return lambda **tables: write_archive(tmp_path / "data", **tables)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def storage(tmp_path, monkeypatch):
    return FailingStorage(tmp_path, monkeypatch)
