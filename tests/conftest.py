"""Shared fixtures: one local session, and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from visitflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="visitflow-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf(request, data_dir) -> str:
    """The small scale, and the copy of it with nulls, repeated rows and repeated keys."""
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the session's checkpoint folder."""
    from visitflow.session import new_run_dir

    return new_run_dir(spark, "test")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Compare a Spark result with expected rows (dicts or tuples) as multisets."""
    columns = columns or spark_df.columns
    got = as_multiset([r.asDict() for r in spark_df.collect()], columns)
    if expected_rows and not isinstance(expected_rows[0], dict):
        expected_rows = [dict(zip(columns, r)) for r in expected_rows]
    want = as_multiset(expected_rows, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
