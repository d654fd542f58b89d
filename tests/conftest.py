"""Shared fixtures: a local Spark session, the test-table folders and a
DuckDB connection with the same tables as views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("quotes", "trips", "trip_lines", "saved_stats", "stations", "system_specs")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("ledgerline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-ckpt-"))
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, columns=None, digits=6):
    """Spark rows as a sorted list of tuples with rounded floats."""
    cols = columns or df.columns
    out = [tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def duck_rows(con, sql, digits=6):
    rel = con.execute(sql)
    out = [tuple(_norm(v, digits) for v in row) for row in rel.fetchall()]
    return sorted(out, key=repr)


def assert_same(spark_rows, oracle_rows):
    assert len(spark_rows) == len(oracle_rows), (len(spark_rows), len(oracle_rows))
    for a, b in zip(spark_rows, oracle_rows):
        assert a == b, (a, b)
