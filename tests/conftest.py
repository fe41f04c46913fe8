import os

import pytest

from storepanel.session import build_session, session_settings
from tests import chains
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries run once on a few rows, so full JIT optimization costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("storepanel tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a generated dataset with enough stores for accuracy assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return chains.make_edge_case_inputs()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_tables):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables, [])
    )
