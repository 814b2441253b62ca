"""Shared fixtures for the Spark session and sample tables."""

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from shopgrade.session import configure, session_builder
from tests.bruteforce.portfolio import BruteForce
from tests.helpers import get_physical_plan, get_scans_since


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder within TEST_DATA_DIR that holds the sample tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        # Use a zone with a large UTC offset and DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def brute_force(data_dir):
    return BruteForce(data_dir)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def mount(setting, tmp_path):
    """Return a ViewFS URI for `tmp_path` that resolves only through the session's filesystem config."""
    mount_table = uuid.uuid4().hex
    setting(f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri())
    return f"viewfs://{mount_table}/mounted"


@pytest.fixture
def rows_read(spark, setting):
    """Return a function that runs `step` and counts the rows read by scans of `path` that include `column`."""
    setting("spark.sql.maxMetadataStringLength", 1000)

    def count_scanned_rows(step, path, column):
        _, last_execution_id = get_scans_since(spark, None)
        step()
        scans, _ = get_scans_since(spark, last_execution_id)
        return sum(
            num_rows
            for columns, location, num_rows in scans
            if column in columns and str(path) in location
        )

    return count_scanned_rows
