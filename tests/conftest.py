"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "author_snaps",
    "category_snaps",
    "book_snaps",
    "web_records",
    "listing_pages",
    "catalog_rows",
    "catalog_files",
]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="folio-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("folio-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for files written by one test."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_root("sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables under ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str) -> list[tuple]:
    got = duck(root).execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in got), key=repr)


def assert_same_rows(df, root: str, sql: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) of the statement."""
    con = duck(root)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == names
    left, right = rows_of(df), sql_rows(root, sql)
    assert len(left) == len(right)
    assert left == right
