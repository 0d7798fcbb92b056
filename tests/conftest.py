import os

import pytest

from fondsmith.session import build_session
from tests.support.odd_catalogue import generate_edge_case_catalogue
from tests.support.tables import Tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def _load_sample(name: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built-1",
        help="comma-separated catalogues to compare on: built-SEED, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """Create a local session with an unusual time zone, since results must not depend on it."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    kind, _, seed = request.param.partition("-")
    if kind == "built":
        return Tables.write(
            tmp_path_factory.mktemp("catalogue"),
            **generate_edge_case_catalogue(int(seed))
        )
    return _load_sample(request.param)


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Load a representative sample catalogue large enough for model training."""
    return _load_sample("sf0.01")


@pytest.fixture
def catalogue_of(tmp_path_factory):
    """Return a factory that writes a catalogue with the given rows, leaving other tables empty."""
    return lambda **rows_by_table: Tables.write(
        tmp_path_factory.mktemp("catalogue"), **rows_by_table
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
