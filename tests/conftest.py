"""Shared fixtures: one Spark session, the table folders and a DuckDB oracle.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from kirana.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "kirana-tests", shuffle_partitions=8)
    sc = session.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="/tmp/run-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="/tmp/run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def canon(rows) -> list:
    """Rows as a sorted list of tuples, floats rounded, decimals normalised."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
