"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from hushline.session import build_session

TABLES = ["spectrum_lines", "tagged_lines", "wav_files", "annotations"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hushline-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hushline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(value):
    if isinstance(value, float):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_rounded(v) for v in value)
    return value


def _sort_key(row, key_len: int) -> str:
    return repr(tuple(_rounded(v) for v in row[:key_len]))


def rows_match(got, expected, key_len: int, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as bags, sorting by the first ``key_len`` fields."""
    got = sorted((tuple(_plain(v) for v in r) for r in got), key=lambda r: _sort_key(r, key_len))
    expected = sorted((tuple(_plain(v) for v in r) for r in expected), key=lambda r: _sort_key(r, key_len))
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        if not _close(g, e, rel):
            return False, f"first difference:\n  spark:  {str(g)[:400]}\n  duckdb: {str(e)[:400]}"
    return True, ""


def assert_matches_sql(df, con, sql: str, key_len: int, rel: float = 1e-9):
    ok, why = rows_match(df.collect(), con.sql(sql).fetchall(), key_len, rel)
    assert ok, why
