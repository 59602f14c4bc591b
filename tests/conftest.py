"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 source
folders (and the small ``odd`` copy with NULLs, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from railhouse.config import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session(
        "local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.railhouse.lake.dir": f"{scratch}/lake",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the checkpoint folder the session names; only a session without one gets a scratch folder.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-case-", dir="/tmp")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["train_runs", "corridors", "feed_pages", "fetch_requests", "fetch_attempts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con
