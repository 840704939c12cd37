"""Fixtures shared by all tests."""

import pytest

from cubeyard import Store, build_session
from tests.support import LARGE_DATA_CONF, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler; its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_store(spark):
    return Store.open(spark, data_dir("sf0.01"))


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data query plans on small tables for one test."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)
