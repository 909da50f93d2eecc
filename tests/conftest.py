"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-test-"))
    yield session


def _same(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], key_idx: list[int], rel: float = 1e-7) -> None:
    """Compare two row lists matched by their key columns, with a float tolerance."""

    def key(r):
        return tuple(str(r[i]) for i in key_idx)

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for x, y in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert len(x) == len(y)
        for i, (u, v) in enumerate(zip(x, y)):
            assert _same(u, v, rel), f"column {i}: {u!r} != {v!r} in {x} vs {y}"
