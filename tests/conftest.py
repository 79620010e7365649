"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from idlewatch.session import build_session
from tests.builders import (
    OFFICE_TABLES,
    TEMPLATES,
    generate_dirty_tables,
    write_sharded_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: it is not worth its cost for thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # DST skips midnight once a year in this zone, which exposes timezone-dependent results.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data at the scales sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def office(tmp_path_factory) -> str:
    """Create a data directory containing the small hand-written roster."""
    return write_tables(tmp_path_factory.mktemp("office"), **OFFICE_TABLES)


@pytest.fixture(scope="session")
def untidy_data(tmp_path_factory) -> str:
    """Create a directory of dirty data, with each table shuffled and sharded across files."""
    return write_sharded_tables(
        tmp_path_factory.mktemp("untidy"), n_files=3, **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), mail_templates=TEMPLATES.items()
    )
