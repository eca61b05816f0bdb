import os
from datetime import datetime
from pathlib import Path

import pytest

from fareledger.operators.scale.ordering import MAX_GROUP_SETTING
from fareledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_rows, write_tables

# The tests run thousands of tiny stages, so tune the JVM for startup time rather than throughput.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session that forces large-data code paths, in a time zone with daylight saving.

    Every group is treated as skewed; partition coalescing and auto-broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(MAX_GROUP_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes input tables (empty if omitted) and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "input", **rows_by_table)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file of rows to an input table's directory."""

    def append_file(table, *rows, modified=None):
        table_dir = tmp_path / "input" / f"{table}.parquet"
        path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
        # A stream may be polling the directory, so write a hidden file and rename it atomically.
        temp_path = table_dir / f".{path.name}"
        write_rows(temp_path, table, rows)
        if modified:
            os.utime(temp_path, (datetime.fromisoformat(modified).timestamp(),) * 2)
        temp_path.rename(path)

    return append_file
