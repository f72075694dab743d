"""Shared fixtures: one local Spark session and an independent SQL engine over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from padron.session import local_session

TABLES = ("feed_fetches", "feed_files", "museum_lines", "cinema_lines", "library_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="padron-test-"))
    yield session


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset_dir(request):
    """Folders with the landed tables: a scale sample and the odd-rows copy."""
    return tables_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


def sql_rows(folder: str, sql: str):
    """Rows of ``sql`` run by an independent SQL engine over the tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def as_bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    """Spark result equals the expected rows as a multiset."""
    got = as_bag([tuple(r) for r in df.collect()])
    want = as_bag(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
