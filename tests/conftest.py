"""Fixtures shared by all tests."""

import os
from functools import partial
from pathlib import Path

import pytest

from embergrid.operators import grid, joins
from embergrid.session import build_session, session_settings
from tests import awkward
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset, so every test also checks time zone independence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a sample dataset large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write the edge-case dataset and return its path."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs are spread across tasks like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-data code paths: non-broadcast joins, hot key handling and graph contraction."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    monkeypatch.setattr(
        joins, "find_hot_keys", partial(joins.find_hot_keys, rows_per_task=3)
    )
    monkeypatch.setattr(
        grid,
        "connected_components",
        partial(grid.connected_components, edges_per_task=2),
    )
