"""Shared Spark session and dataset fixtures."""

import os
from contextlib import ExitStack

import pytest

from tests import builders
from tests.odd_tables import edge_case_tables
from tillwright.session import session_builder, settings
from tillwright.sources.tables import InputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose code that depends on the session time zone.
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = session_builder("tests").master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings(spark, overrides))


@pytest.fixture
def as_if_large(configure):
    configure(builders.LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"), product_details=[])


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over all three datasets, using large-table query plans for the edge cases."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables and opens them as an ``InputFolder``."""

    def make(**tables):
        return InputFolder(
            spark, builders.write_tables(tmp_path_factory.mktemp("input"), **tables)
        )

    return make


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "the output")
