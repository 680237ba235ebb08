"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("recommendations", "pocs", "hpid_info", "products", "product_slim", "alerts", "recommendation_arrivals",
          "publications")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("recoflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recoflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="recoflow-test-")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_rows(left, right) -> bool:
    """Equal multisets of rows; floats compared with a small tolerance, NaN equal to NaN."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if Counter(a) == Counter(b):
        return True
    return len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
                                    for x, y in zip(a, b))


def assert_matches_sql(df, con, sql: str):
    """The DataFrame holds the same columns and rows as the SQL run in DuckDB."""
    res = con.execute(sql)
    cols = [d[0].lower() for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == cols
    got = df.collect()
    assert len(got) == len(expected)
    assert same_rows(got, expected)
