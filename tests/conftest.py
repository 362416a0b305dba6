"""Shared fixtures: one local Spark session and a DuckDB view over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "star_catalog", "catalog_lines", "light_curves", "sky_points",
    "graph_vertices", "graph_edges", "db_tables",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablescope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.tablescope.output.dir", os.path.join(scratch, "outputs"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df_rows, digits: int = 9):
    """Order-insensitive, float-tolerant multiset of rows."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in df_rows), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 9):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(duck_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
