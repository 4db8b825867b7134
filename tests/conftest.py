"""Fixtures shared by all tests."""

import os

import pytest

from branchcast.session import build_session
from tests.messy_data import build_messy_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with widely different session and JVM time zones.

    The session time zone has a DST gap at 02:00 on 2020-10-04.
    """
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Pacific/Honolulu",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, dense enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write small input tables covering edge cases and return their directory."""
    return write_input_tables(tmp_path_factory.mktemp("messy"), **build_messy_tables())
