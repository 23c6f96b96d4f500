"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from transitlake.session import build_session

TABLES = ("trip_rows", "batch_periods", "zone_files", "weather_alerts", "vehicle_trips")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="transitlake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with the folder's tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()[:19]
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if not isinstance(value, (dict, set, str)) and pd.isna(value):
        return None
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_canon(v) for v in row) for row in frame[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same column names and the same multiset of rows (floats to 6 places)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    columns = list(got.columns)
    got_rows, want_rows = rows_of(got, columns), rows_of(expected, columns)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
