import os
from pathlib import Path

import pytest

from paperkite.session import start_session
from tests.helpers import LARGE_INPUT_SETTINGS

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Denver",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Return a dataset directory. The 'odd' dataset (nulls, duplicates) uses large-input settings."""
    folder = data_root / request.param
    if request.param == "odd":
        if not folder.exists():
            pytest.skip("this copy of the test data has no odd tables")
        request.getfixturevalue("as_if_large")
    return str(folder)
