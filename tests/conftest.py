import os

import pytest
from hypothesis import HealthCheck, settings

from pairlink.session import build_session
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_SETTINGS, configured

BUILT_IN_FOLDERS = ("medium", "awkward")

# Keep the example count low: each example is a whole table and runs a Spark job.
settings.register_profile(
    "tables",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("tables")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", action="append", help="test the jobs on this data folder instead"
    )


def pytest_generate_tests(metafunc):
    datasets = metafunc.config.getoption("tables", None) or BUILT_IN_FOLDERS
    for name in {"data_dir", "module_data_dir"}.intersection(metafunc.fixturenames):
        metafunc.parametrize(name, datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """A dataset large enough for the 1000-term limit to truncate the abstract vocabulary."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


def _data_folder(request, spark):
    """Yield the requested data directory, applying large-input settings for the edge-case data."""
    is_built_in = request.param in BUILT_IN_FOLDERS
    with configured(spark, LARGE_INPUT_SETTINGS if request.param == "awkward" else {}):
        yield (
            request.getfixturevalue(f"{request.param}_dir")
            if is_built_in
            else request.param
        )


data_dir = pytest.fixture(_data_folder, name="data_dir")
module_data_dir = pytest.fixture(_data_folder, name="module_data_dir", scope="module")
