"""Shared test fixtures: the Spark session and feed directories."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import SparkSession

from loanloom.plans.backfill import rebuild_snapshots
from loanloom.snapshots import DEFAULT_SNAPSHOTS
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from tests.made_up_feeds import generate_tables, add_second_delivery
from tests.support import SUMMER_SNAPSHOTS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return add_second_delivery(generate_tables())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    """A directory of small edge-case feeds with nulls, duplicates, conflicting rows and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_store(spark, tmp_path_factory, odd_tables):
    """A fully built store in the same directory as its edge-case feeds. Tests must treat it as read-only."""
    root = write_tables(tmp_path_factory.mktemp("odd-store"), odd_tables)
    store = Store(spark, root)
    rebuild_snapshots(store, Feeds(spark, root).read_all(), DEFAULT_SNAPSHOTS)
    return store


@pytest.fixture(scope="session")
def feeds(spark, odd_dir):
    return Feeds(spark, odd_dir)


@pytest.fixture(scope="session")
def summer_dir(spark, feeds, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("summer")))
    rebuild_snapshots(store, feeds.read_all(), SUMMER_SNAPSHOTS)
    return store.folder.path


@pytest.fixture
def summer_store(spark, summer_dir, tmp_path):
    """A per-test copy of a fully built three-month store that is safe to modify."""
    return Store(spark, str(shutil.copytree(summer_dir, tmp_path / "store")))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
