import os
from pathlib import Path

import pytest

from splitline.session import build_session
from splitline.sources.schemas import TABLES
from tests.support import builders, damage


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of small plans, for which the JVM's C2 JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    """A copy of the sample tables with malformed values, duplicate keys and unknown editions injected."""
    return damage.write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which all tables are empty except editions and weather."""
    tables = dict.fromkeys(TABLES, []) | {
        "editions": builders.EDITIONS,
        "race_weather": builders.WEATHER,
    }
    return builders.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Factory that writes tables to a new data directory, with one edition per race and its weather by default."""

    def make(**tables) -> str:
        defaults = {"editions": builders.EDITIONS, "race_weather": builders.WEATHER}
        return builders.write_tables(
            tmp_path_factory.mktemp("tables"), **defaults | tables
        )

    return make


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
