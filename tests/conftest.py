"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.session import build_session
from ledgerloom.sources.tables import source_path

TABLES = (
    "ledger_lines", "scenario_import", "ops_archive", "po_headers", "po_lines", "workers",
    "fleet_mileage", "events", "gl_accounts", "cost_centers", "locations", "projects", "buildings",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{
            "spark.sql.warehouse.dir": str(warehouse),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_path(folder, name)}')"
        )
    return con


def add_close_tables(con, spark, folder: str, work) -> None:
    """Views of the tables that the close writes for a source folder."""
    tables = {"actuals": jobs.build_actuals, "forecasts": jobs.restate_scenarios, "unified": jobs.consolidate_financials}
    for name, job in tables.items():
        job(spark, folder).write.parquet(str(work / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{work / name}/*.parquet')")


@pytest.fixture(scope="session")
def duck(spark, sf_dir, tmp_path_factory):
    con = duckdb_over(sf_dir)
    add_close_tables(con, spark, sf_dir, tmp_path_factory.mktemp("close"))
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(spark, odd_dir, tmp_path_factory):
    con = duckdb_over(odd_dir)
    add_close_tables(con, spark, odd_dir, tmp_path_factory.mktemp("close"))
    yield con
    con.close()
