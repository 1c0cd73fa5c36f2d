"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from rowsieve.plans.provinces import Provinces
from rowsieve.session import build_session
from rowsieve.sources.batches import BatchStore
from tests import datasets

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,hostile,empty",
        help="the data to compare queries with their SQL on: 'hostile', 'empty' or subfolders of "
        "TEST_DATA_DIR, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rowsieve-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(small, tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(small, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    return datasets.write_empty_dataset(small, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(request, data_root) -> str:
    if request.param in ("hostile", "empty"):
        return request.getfixturevalue(request.param)
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def provinces(spark, small) -> Provinces:
    return Provinces.read(spark, small)


@pytest.fixture
def store(spark, tmp_path) -> BatchStore:
    return BatchStore(spark, str(tmp_path / "store"))
