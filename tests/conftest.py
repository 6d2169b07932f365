"""Shared fixtures: a local Spark session, an empty warehouse, and source archives for queries."""

import os
from pathlib import Path

import pytest

from filmloom import frames
from filmloom.operators import skew
from filmloom.session import get_session, settings
from filmloom.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_sources
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so query plans match those for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def at_scale(no_broadcast, monkeypatch):
    """Force large-table code paths on small inputs and treat the top eight keys as hot keys."""
    monkeypatch.setattr(frames, "TINY_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_HOT_TASKS", 0)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.9)


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_sources(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request):
    """Parametrize over the archive types. The edge-case archive uses large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_archive")
