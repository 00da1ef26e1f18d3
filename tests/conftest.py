"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from faregate.schemas import TABLE_NAMES, TABLE_SCHEMAS
from faregate.sources.tables import Tables, load_tables


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR: 'sf0.01', 'sf0.001' or the 'odd' copy beside them."""
    root = data_root().rstrip("/")
    if name == "odd":
        return os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(os.path.join(root, "odd")) \
            else os.path.join(root, "odd")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="faregate-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


def bundle(spark, **rows) -> Tables:
    """All tables, with the given rows each and otherwise empty; missing last columns are null."""
    def frame(name):
        width = len(TABLE_SCHEMAS[name].fields)
        return spark.createDataFrame([(*row, *[None] * (width - len(row))) for row in rows.get(name, [])], TABLE_SCHEMAS[name])
    return Tables(spark, frames={name: frame(name) for name in TABLE_SCHEMAS})


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request, spark):
    folder = table_dir(request.param)
    return load_tables(spark, folder), duck_for(folder)


def canon(value):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", None)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
