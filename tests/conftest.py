"""Shared fixtures: one local Spark session, the test-data folder, and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from vendorlens.sources.tables import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vendorlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon(v):
    """Sort key that treats equal numbers alike whatever their type."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isinf(f):
            return (1, "inf" if f > 0 else "-inf")
        return (1, f"{f:.6e}")
    return (1, str(v))


def _row_key(row):
    return tuple(_canon(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and math.isnan(a):
        a = None
    if isinstance(b, float) and math.isnan(b):
        b = None
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal)) and (
        isinstance(a, float) or isinstance(b, float)
    ):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Equal as multisets; doubles within a relative 1e-9."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    left.sort(key=_row_key)
    right.sort(key=_row_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for i, (x, y) in enumerate(zip(a, b)):
            name = columns[i] if columns else i
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\n spark {a}\n sql   {b}"
