"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from vacancyscope import build_session
from vacancyscope.session import checkpoint_root

TABLES = ["advert_files", "listing_rows", "currency_markers", "search_terms"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="vacancyscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str):
    """A DuckDB connection with the stored tables registered as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(duck_rows)
    if got != want:
        only_got = list((got - want).elements())[:5]
        only_want = list((want - got).elements())[:5]
        raise AssertionError(f"spark-only rows {only_got}\nsql-only rows {only_want}")
