"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tenantlens.session import build_session
from tenantlens.sinks.store import TableStore
from tests.scrambled import RandomTenantGenerator
from tests.tenants import write_tenant


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone far from UTC, to catch zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tenants sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tenant_of(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a tenant from rows keyed by table name and returns its path."""
    return lambda **tables: write_tenant(tmp_path_factory.mktemp("tenant"), tables)


@pytest.fixture(scope="session")
def scrambled(spark, tmp_path_factory) -> str:
    """Return the directory of a small random tenant with conflicts, missing data and duplicates."""
    return write_tenant(
        tmp_path_factory.mktemp("scrambled"), RandomTenantGenerator(1).tenant()
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    """Return a fresh directory path for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output_dir) -> TableStore:
    """Return a TableStore backed by `output_dir`."""
    return TableStore(spark, output_dir)


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create a database in the session catalog at `tmp_path/catalog` and return its name."""
    name = f"lakehouse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.fixture
def with_settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)
