import os
from pathlib import Path

import pytest

from playlake.session import build_session
from tests import small_world
from tests.statements import connect_duckdb, run_named_statement
from tests.support import LandingBuilder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="Which folder of TEST_DATA_DIR the queries are run on.",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's slower, optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(request) -> str:
    """Return the landing directory containing the generated tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(tables):
    return connect_duckdb(tables)


@pytest.fixture(scope="session")
def built(tmp_path_factory) -> str:
    return small_world.build(LandingBuilder(tmp_path_factory.mktemp("small_world")))


@pytest.fixture(params=["built", "tables"])
def world(request) -> str:
    """Parametrize a test over the small handwritten landing directory and the generated one."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(world):
    """Return a function that runs a named SQL statement on `world` and returns a pandas DataFrame."""
    conn = connect_duckdb(world)
    return lambda name: run_named_statement(conn, name).to_pandas()


@pytest.fixture
def landing(tmp_path) -> LandingBuilder:
    """Return a builder for an empty landing directory that the test can populate."""
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
