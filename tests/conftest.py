import os
from pathlib import Path

import pytest

from crosswave import runtime
from crosswave.session import build_session
from tests.awkward import write_edge_case_tables

# The shared session runs thousands of small, distinct query plans, so it needs larger caches for generated code.
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory that contains the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(sample_tables, tmp_path_factory) -> str:
    """Return a directory of sample tables for a few countries, with edge-case names, extra nulls and duplicates."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_tables / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_values = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def pretend_large(settings):
    """Return a function that forces the large-data code paths on small data: split groups and no broadcast joins."""

    def force_large_data_paths(task_rows: int) -> None:
        settings(
            {
                runtime.TASK_ROWS_SETTING: task_rows,
                runtime.BROADCAST_BYTES_SETTING: -1,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )

    return force_large_data_paths
