from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from garoa.session import build_session
from garoa.sources.dataset import Dataset
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    settings = {
        "spark.driver.memory": "4g",
        # The optimizing JIT is not worth its cost for thousands of tiny jobs, and Hadoop spawns processes per local file.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux"),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset covering 10 locations over two years."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset with 100 locations, large enough for model evaluation."""
    return _get_sample_dir("sf0.01")


def _get_sample_dir(name: str) -> str:
    return str(
        Path(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            name,
        )
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def own_catalog(spark):
    """Drop all catalog tables after a test so that later tests can reuse their names."""
    yield
    for (database,) in spark.sql("SHOW DATABASES").collect():
        for table in spark.sql(f"SHOW TABLES IN {database}").collect():
            spark.sql(f"DROP TABLE {database}.{table.tableName}")


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them on teardown."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and broadcast joins to simulate cluster-scale plans on small data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.garoa.broadcastBytes", "-1")


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run every job on larger and on empty tables",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]
