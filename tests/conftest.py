"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from caselake.schemas import INPUT_TABLES
from caselake.session import build_session
from caselake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import cluster_like_session, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered_spark(spark):
    return cluster_like_session(spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables(seed=7).items():
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)
