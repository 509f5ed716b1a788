"""Shared fixtures: one local Spark session and the test data folder.

TEST_DATA_DIR names the folder that holds the scale folders (sf0.001,
sf0.01, sf0.1) and the small 'odd' copy with nulls and repeats.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from rentwatch.session import build_session
from rentwatch.sources.tables import ensure_checkpoint_dir

TABLES = ["site_sources", "broker_registry", "stored_property", "captures", "raw_cards"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[8]", app="rentwatch-tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="rentwatch-test-checkpoints-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {name}")
    return path


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(base: str, sql: str):
    """Run reference SQL in DuckDB over the folder's tables, registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(df, base: str, sql: str):
    got = bag(df.collect())
    want = bag(duck_rows(base, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
