"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the data scales (sf0.001, sf0.01, sf0.1) and the ``odd``
copy is taken from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from pricebook.tables import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricebook-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.sparkContext.getConf().get("spark.checkpoint.dir")
        session.sparkContext.setCheckpointDir(configured or os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="pricebook-out-")


_DUCK = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of ``scale``."""
    if scale not in _DUCK:
        con = duckdb.connect()
        for name in TABLE_NAMES:
            path = os.path.join(data_dir(scale), f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[scale] = con
    return _DUCK[scale]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, scale: str, columns=None) -> None:
    """The Spark result equals the DuckDB statement as a multiset of rows."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    rel = duck(scale).sql(sql)
    names = rel.columns
    want = [tuple(_norm(row[names.index(c)]) for c in columns) for row in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
