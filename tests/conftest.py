"""Shared pytest fixtures for the Spark session and source data folders."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallystar.mart.load import load_mart
from tallystar.mart.star import Mart
from tallystar.sources.catalog import open_sources
from tallystar.storage.scratch import CHECKPOINT_DIR_KEY
from tallystar.storage.store import TableStore
from tests import datasets

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.default.parallelism", "2")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def own_locations_only():
    """Unset ``TALLYSTAR_*`` variables to isolate the tests from external marts and databases."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in [name for name in os.environ if name.startswith("TALLYSTAR_")]:
            monkeypatch.delenv(name)
        yield


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    configure(BROADCAST_THRESHOLD_KEY, "-1")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def source_dir(tmp_path_factory):
    """Return a factory that writes the given tables to a new source folder."""
    return lambda tables: datasets.write_sources(
        tmp_path_factory.mktemp("sources"), tables
    )


@pytest.fixture(scope="session")
def small_dir(source_dir):
    return source_dir(datasets.make_small_dataset())


@pytest.fixture(scope="session")
def odd_tables():
    return datasets.make_edge_case_dataset(seed=2)


@pytest.fixture(scope="session")
def odd_dir(source_dir, odd_tables):
    return source_dir(odd_tables)


@pytest.fixture(scope="session")
def empty_dir(source_dir):
    return source_dir({})


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_sources(spark, small_dir):
    return open_sources(spark, small_dir)


@pytest.fixture(scope="session")
def small_store(spark, small_sources):
    """Return a store loaded with the small dataset's mart. Tests must treat it as read-only."""
    mart_store = TableStore(spark)
    load_mart(mart_store, small_sources)
    return mart_store


@pytest.fixture(scope="session")
def small_mart(small_store):
    return Mart.read(small_store.latest())
