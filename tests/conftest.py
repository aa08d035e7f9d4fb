from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from loggrove.session import (
    BROADCAST_BYTES,
    PAGE_BYTES,
    SEQUENCE_ROWS,
    create_session,
    session_conf,
)
from tests.odd_rows import write_with_edge_case_rows

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that reproduces common cluster pitfalls.

    Its time zone has a DST gap within the data's range, and its workers cannot import this package.
    """
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = create_session("local[4]", **conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample tables, unmodified."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of mid-sized sample tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), folder)
    return str(folder)


@pytest.fixture(params=["roomy", "tight"])
def limits(request, spark):
    """Run a test with default size limits, then with low ones that force the large-data paths."""
    low_limits = {BROADCAST_BYTES.key: 0, PAGE_BYTES.key: 2500, SEQUENCE_ROWS.key: 40}
    with session_conf(spark, low_limits if request.param == "tight" else {}):
        yield request.param
