"""Shared fixtures: a local session, the test-data folder and table builders."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from oriel.session import local_session
from oriel.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=4, shuffle_partitions=4, app="oriel-tests")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def write_tables(spark, folder, tables: dict) -> str:
    """Write small tables built by a test, with the declared schemas, into ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            table_path(str(folder), name))
    return str(folder)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            return str(value)
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the rows of the DuckDB statement (doubles to 6 decimals)."""
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(duck_rows(data_dir, sql))
    assert len(got) == len(want)
    assert got == want
