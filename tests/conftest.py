"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_shop import odd_tables
from tests.support import get_formatted_plan, write_table
from tillwise.operators import joins
from tillwise.session import build_session
from tillwise.sources.schemas import INPUT_TABLES


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name).absolute())


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Start outside the repo so that, as on a cluster, workers cannot import the package from the cwd.
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def shop():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_shop")
    for name, rows in odd_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """Write the edge-case dataset without sales: invoice lines, invoice feed and export files are empty."""
    data_dir = tmp_path_factory.mktemp("empty_shop")
    tables = odd_tables() | {
        "invoice_lines": [],
        "invoice_feed": [],
        "export_files": [],
    }
    for name in INPUT_TABLES:
        write_table(data_dir, name, tables[name])
    return str(data_dir)


@pytest.fixture
def salted_joins(monkeypatch):
    """Force salted joins by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path] = get_formatted_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def session_settings(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    changed_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)
