"""Shared fixtures: one local Spark session, the test-data folder, and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("outage_reports", "generation_reports", "coal_stocks", "grid_readings", "renewable_generation",
          "installed_capacity", "energy_balance", "capacity_pages", "dispatch_offers", "dispatch_demand",
          "storage_projects", "technology_costs")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from gridlens.session import build_session, use_checkpoint_dir

    session = build_session("local[8]", "gridlens-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel=1e-7, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _round_key(row):
    return tuple(round(x, 4) if isinstance(x, float) else x for x in row)


def assert_same_rows(spark_rows, duck_rows, columns):
    """Compare two row sets as bags, floats within a small relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _key(_round_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: _key(_round_key(r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for name, x, y in zip(columns, ra, rb):
            assert _close(x, y), f"column {name}: spark {x!r} vs sql {y!r}\n spark row {ra}\n sql row {rb}"
