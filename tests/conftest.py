"""Shared fixtures: one local session for the whole run, the test tables,
and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import sys
from collections import Counter

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["call_segments", "call_metadata", "recording_files",
          "emotion_results", "call_insights"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the "
                           "sf0.001, sf0.01 and sf0.1 table folders")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import callscope from the repository root.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [ROOT] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep)
                  if p])
    from callscope.session import build_session
    session = build_session("local[4]", "callscope-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, folder: str, sql: str):
    """``df`` equals the SQL result as a multiset of rows, same columns."""
    rows = df.collect()
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols
    got = Counter(norm(tuple(r)) for r in rows)
    want = Counter(norm(tuple(r)) for r in expected)
    assert got - want == Counter() and want - got == Counter(), (
        f"only in Spark: {list((got - want).items())[:3]}; "
        f"only in SQL: {list((want - got).items())[:3]}")
