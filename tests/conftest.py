import os

import pytest

from taxotrend.session import build_session
from taxotrend.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic input tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and realistic datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)
