import os

import pytest

from lendmill.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # AQE would coalesce small inputs into one partition, leaving partition boundaries untested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset: a few thousand rows per table, with typical data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Edge-case dataset: a few hundred rows per table, with many ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty dataset: only the two static reference tables have rows."""
    tables = {
        name: rows if name in ("saved_models", "state_regions") else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
