"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone

import duckdb
import pyarrow.parquet as pq
import pytest

from slocast.session import build_session
from slocast.sources.tables import SCHEMAS

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(name: str) -> str:
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "slocast-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slocast-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, sql: str, tables_dir: str, columns=None):
    """The DataFrame holds exactly the rows of the DuckDB query (as a multiset)."""
    cols, rows = duck_rows(sql, tables_dir)
    columns = columns or cols
    assert list(df.columns) == columns or set(columns) <= set(df.columns), (df.columns, columns)
    idx = [cols.index(c) for c in columns]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    got = sorted(spark_rows(df, columns), key=_key)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; extra {extra}")


def split_table(src: str, dst_dir: str, order: str, parts: int, start: int = 0, stop: int | None = None):
    """Write consecutive slices of a table (by ``order``) as separate files, oldest first."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    bounds = [n * i // parts for i in range(parts + 1)]
    stop = parts if stop is None else stop
    for i in range(start, stop):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dst_dir}/part-{i:03d}.parquet")
        mtime = time.time() - 1000 + i
        os.utime(f"{dst_dir}/part-{i:03d}.parquet", (mtime, mtime))
