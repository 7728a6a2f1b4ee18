import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stargauge.queries.catalog import discover_queries
from stargauge.session import build_session
from stargauge.sources.warehouse import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import TEST_SETTINGS, collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with all edge-case rows appended."""
    tables = {
        name: collect_rows(pq.read_table(data_root / "sf0.001" / f"{name}.parquet"))
        + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("messy"), tables)


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a catalog query on the given rows in a new data directory."""

    def run_query(name, **tables):
        return discover_queries()[name].run(
            spark, write_tables(tmp_path_factory.mktemp(name), tables)
        )

    return run_query
