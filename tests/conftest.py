"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("repo_commits", "repo_languages", "commit_exports", "commit_changes", "events", "part")


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cadence-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    return v


def rows_of(rows) -> list[tuple]:
    """Rows as sorted, comparable tuples (floats rounded, timestamps in UTC)."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, ordered: bool = False) -> None:
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
