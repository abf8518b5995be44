"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["advertisers", "product_views", "ad_events", "top_20", "top_20_ctr"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("adrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adrank-test-ckpt-"))
    yield session
    session.stop()


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return ("f", str(v))
        return ("f", float(f"{v:.9g}"))
    if hasattr(v, "asDict"):  # a struct, which DuckDB returns as a dict
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (floats to 9 significant digits)."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(g.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}"
        )
