"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from sponsorscope.jobs.build import build_warehouse
from sponsorscope.session import start_session
from sponsorscope.sources.tables import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return TableFolder(spark, data_dir)


@pytest.fixture(scope="session")
def warehouse_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def warehouse(tables, warehouse_dir):
    inputs = (
        tables.read(name) for name in ("lca_filings", "petition_counts", "role_rules")
    )
    return build_warehouse(*inputs, warehouse_dir).warehouse
