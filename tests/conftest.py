"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from occurlab.session import build_session

RAW_TABLES = ("occurrences", "aircraft", "injury", "narratives", "stop_terms")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="occurlab-test-")
    session = build_session("occurlab-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": checkpoint,
                                        "spark.sql.warehouse.dir": f"{checkpoint}/warehouse",
                                        "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The sf0.01 tables."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck_over(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)
