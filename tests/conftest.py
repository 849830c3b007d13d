"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from haulwise.session import ensure_checkpoint_dir, local_session
from haulwise.sources.schemas import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="haulwise-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="haulwise-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("d", format(decimal.Decimal(repr(v)).quantize(decimal.Decimal("1e-9")).normalize(), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("n", "")
    return ("s", str(v))


def rows_as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
