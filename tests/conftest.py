"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        # On one machine, listing many small partition folders is faster without a Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run in local mode, where a local folder is the shared folder.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-"))
    yield session
    session.stop()


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
