"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from onramp.session import build_session

TABLES = ["crm_deals", "crm_companies", "crm_deal_pages", "crm_deal_links", "pm_companies",
          "pm_users", "pm_task_statuses", "pm_task_types", "pm_lists", "pm_tasks", "pm_pages",
          "pm_sync_state"]


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "onramp-tests", master="local[8]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="onramp-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def scale_root(request):
    """Each comparison runs on the sf0.01 tables and on the odd-rows copy."""
    root = data_dir(request.param)
    if root not in _DUCKS:
        _DUCKS[root] = duck_for(root)
    return root, _DUCKS[root]
