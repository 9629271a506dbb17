"""Shared Spark session and archive fixtures for the test suite."""

import os
from pathlib import Path

import pytest

from siltworks.operators.lookup import BROADCAST_BYTES_SETTING
from siltworks.session import build_session
from tests.support.archives import write_archive
from tests.support.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large-table plans by disabling broadcasts and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_archives() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("messy"),
        **generate_messy_tables(seed=int(os.environ.get("MESSY_SEED", 1)))
    )


@pytest.fixture(scope="session", params=["sample", "messy"])
def archive(request, sample_archives, messy_archive) -> str:
    """Parametrize tests over a realistic archive and a small one full of edge cases."""
    return (
        messy_archive if request.param == "messy" else str(sample_archives / "sf0.01")
    )


@pytest.fixture
def make_archive(tmp_path):
    """Return a factory that writes an archive from rows. Repeated calls append files to the same tables."""
    return lambda **tables: write_archive(tmp_path / "archive", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
