"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from aerolith.session import local_session

TABLE_NAMES = ["gps", "drone_state", "drone_events", "wire_messages", "api_requests"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="aerolith-tests")
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the stored tables of ``folder`` as views, UTC session."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_value(v):
    """Comparable form: instants as UTC microseconds, doubles to 9 digits."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(norm_value(x) for x in v.tolist())
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return ("f", float(f"{v[1]:.5g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    """Assert a Spark result equals a DuckDB statement's rows (doubles within
    1e-7 relative); returns the row count."""
    got, want = spark_rows(df), duck_rows(con, sql)
    if not ordered:
        got = sorted(got, key=lambda r: repr(_coarse(r)))
        want = sorted(want, key=lambda r: repr(_coarse(r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b), f"row {i}: {a} != {b}"
    return len(got)
