import os
from pathlib import Path

import pytest

from sheetmill.rendering.files import Folder
from sheetmill.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset and DST expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "input data"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out #1 100%"


@pytest.fixture
def opened(monkeypatch, tmp_path):
    """Return a function that lists the CSV files read by executors since its last call."""
    log_path = str(tmp_path / "opened.log")
    original_read = Folder.read

    def log_and_read(folder, path):
        with open(log_path, "a") as log_file:
            log_file.write(f"{path}\n")
        return original_read(folder, path)

    def drain_read_log() -> list[str]:
        paths = Path(log_path).read_text().splitlines()
        Path(log_path).write_text("")
        return sorted(path for path in paths if path.endswith(".csv"))

    Path(log_path).touch()
    monkeypatch.setattr(Folder, "read", log_and_read)
    return drain_read_log
