"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from cellmill.runtime.session import create_local_session, session_setting
from tests.odd_data import edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Results must not depend on the session time zone, so run the tests outside UTC.
    session = create_local_session(
        settings={"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def setting(spark):
    """Override a Spark session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_datasets(str(tmp_path_factory.mktemp("odd")), edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
