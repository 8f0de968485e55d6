import os
from pathlib import Path

import pytest

from stageflow.session import build_session
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.tables import session_settings, write_tables

# Jobs must not depend on automatic broadcast joins, a UTC session time zone or ANSI casts.
ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def unhelpful_session(spark):
    with session_settings(spark, ADVERSARIAL_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, samples) -> str:
    """Parametrize over sample tables, edge-case tables with adversarial session settings, and empty tables."""
    if request.param == "sample":
        return str(samples / "sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("unhelpful_session")
    return request.getfixturevalue(f"{request.param}_dir")
