import os
from pathlib import Path

import pytest

from staffspan.operators.skew import ROWS_PER_LANE_SETTING
from staffspan.session import build_session
from staffspan.sources import folders
from staffspan.sources.files import write_note
from staffspan.sources.schemas import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.samples import write_tables

pytest.register_assert_rewrite("tests.checks")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staffspan-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session that simulates scale, with auto-broadcast off and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_LANE_SETTING, "4")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_completing(monkeypatch):
    """Return a helper that fails the next write to a matching path between data write and commit."""

    def inject_failure(path_substring):
        def fail_once(session, path, metadata):
            if path_substring in path.replace("/_drafts", ""):
                monkeypatch.undo()
                raise InterruptedError(f"stopped before {path}")
            write_note(session, path, metadata)

        monkeypatch.setattr(folders, "write_note", fail_once)

    return inject_failure


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )
