"""Shared fixtures: one local Spark session and the folders of landed test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and ``odd``, a small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import checkpoint_dir

TABLES = (
    "apps",
    "access_rules",
    "access_log",
    "log_lines",
    "metric_batches",
    "statsd_lines",
    "admin_responses",
    "smaps_dumps",
    "profile_dumps",
    "db_polls",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch(spark) -> str:
    """The checkpoint folder of the session (a local one when the setting is unset)."""
    return checkpoint_dir(spark)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duckdb_over(folder: str):
    """A DuckDB connection with every landed table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con
