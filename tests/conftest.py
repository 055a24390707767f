"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.session import build_session
from skyledger.sources.store import Store
from tests.helpers import ALIASES, make_table

# On tiny tables, the optimizing JIT compiler and concurrent GC cost more time than they save.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC zone with DST to catch time zone dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a declared table from dicts; omitted columns are null."""
    return lambda name, *rows: make_table(spark, name, rows)


@pytest.fixture(scope="session")
def dictionary(table):
    return OblastDictionary(table("oblast_aliases", *ALIASES))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
