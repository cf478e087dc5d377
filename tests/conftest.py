"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from fleetscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fleetscope-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(root: str, sf: str) -> str:
    return os.path.join(root, f"sf{sf}")


def norm(value):
    """Comparable form: doubles rounded to 6 places, timestamps as naive UTC."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows) -> list[str]:
    return sorted(repr(tuple(norm(v) for v in r)) for r in rows)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small DataFrames as ``{folder}/{name}.parquet`` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
