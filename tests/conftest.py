"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tessera.session import get_session

# Project tables, registered as DuckDB views when a query is compared with its SQL.
TABLES = [
    "sensor_records", "change_messages", "stations", "trips", "retail_lines", "bigrams", "tree_lines",
    "launch_pages", "passages", "conll_lines", "image_embeddings", "training_history",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "tessera-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tessera-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The sf0.01 folder, the scale the query checks run at."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, base: str, digits=6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in out), key=repr)


def assert_matches_sql(df, sql: str, base: str, digits=6):
    ours = rows_of(df, digits)
    theirs = duck_rows(sql, base, digits)
    assert len(ours) == len(theirs), (len(ours), len(theirs))
    assert ours == theirs
