"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerlens.skew.hot_keys import HOT_KEY_ROWS_CONF
from tests.odd_ledger import generate_edge_case_tables
from tests.support import get_data_dir, create_local_session, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with create_local_session() as session:
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths by disabling auto-broadcast and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS_CONF, 12)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
