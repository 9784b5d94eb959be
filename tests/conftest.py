"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, time

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "posts",
    "users",
    "votes",
    "badges",
    "post_lines",
    "user_lines",
    "vote_lines",
    "badge_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forumlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("forumlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.forumlens.output.dir", os.path.join(scratch, "tables"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="forumlens-case-")


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _moment(a) == _moment(b)


def _moment(value):
    """Dates and timestamps of any library as plain timestamps; DuckDB's dates arrive as midnights."""
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return datetime.combine(value, time()) if type(value) is date else value


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (v is pd.NaT or (isinstance(v, float) and math.isnan(v)) or v is pd.NA) else v for v in rec))
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    order = key or cols

    def sort_key(row):
        return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)

    g = sorted(_rows(got, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    e = sorted(_rows(expected, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    for i, (x, y) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, x, y):
            assert _same(a, b, rel, abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
