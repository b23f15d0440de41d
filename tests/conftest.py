"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelmill.common import skew
from reelmill.operators import cowatch, least_squares
from reelmill.operators.matching import cells, search
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session in a daylight saving time zone, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 2_000)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest sample of the service's tables."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """A sample with enough users to train a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    """A sample with enough rated reviews to measure prediction error."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small edge-case dataset with hot keys, ties and every kind of invalid value."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory of empty tables."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Lower every size threshold so that small inputs use the plans for large or skewed data."""
    limits = {
        skew: {"HOT_KEY_ROWS": 5, "BROADCAST_BYTES": 0},
        search: {"BROADCAST_VECTORS": 8},
        cells: {
            "LEAF_CANDIDATES": 6,
            "BAND_CANDIDATES": 12,
            "UNIT_CANDIDATES": 5,
            "UNIT_QUERIES": 16,
        },
        cowatch: {"MIN_BLOCK_MOVIES": 7, "MAX_BLOCK_MOVIES": 7, "STRIP_MOVIES": 3},
        least_squares: {"SWEEP_MOVIES": 5},
    }
    for module, overrides in limits.items():
        for name, value in overrides.items():
            monkeypatch.setattr(module, name, value)


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
