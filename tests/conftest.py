"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cardwatch.operators.groups import MAX_GROUP_ROWS
from cardwatch.session import build_session
from cardwatch.sources.landing import Landing
from cardwatch.sources.scratch import temporary_workspace
from cardwatch.sources.warehouse import Warehouse
from tests.support.odd_bank import generate_edge_case_bank, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # On small inputs, compiling generated code takes longer than running the query.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.wholeStage": "false",
            # This zone has a DST transition on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    with temporary_workspace(session):
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths by disabling broadcasts and lowering the group size limit."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS: "12"})


@pytest.fixture
def generated_code(configure):
    """Enable whole-stage code generation, as in production."""
    configure({"spark.sql.codegen.wholeStage": "true"})


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    """Run a test both with and without :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables with about 40,000 operations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_bank(seed=1))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def any_dir(request) -> str:
    """Run a test on both the edge-case and the realistic tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def landing(spark, landing_dir) -> Landing:
    return Landing(spark, str(landing_dir))
