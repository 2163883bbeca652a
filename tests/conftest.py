import os
from pathlib import Path

import pytest

from creaseline.session import build_session
from creaseline.sources.outputs import OutputStores
from tests.leagues import generate_dirty_league, generate_valid_league
from tests.records import write_input_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=8)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory) -> str:
    return write_input_folder(
        tmp_path_factory.mktemp("sound"), **generate_valid_league()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_folder(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_league()
    )


@pytest.fixture
def outputs(spark, tmp_path) -> OutputStores:
    return OutputStores(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
