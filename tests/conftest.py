"""Fixtures shared by all tests."""

import os

import pytest

from loglab.session import SHARED_FOLDER_SETTING, session_builder
from tests.awkward_tables import generate_edge_case_rows, write_tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.getbasetemp() / "spark"
    base_dir.mkdir(exist_ok=True)
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        SHARED_FOLDER_SETTING: str(base_dir / "shared"),
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = (
        session_builder("loglab-tests")
        .master("local[*,2]")
        .config(map=local_conf)
        .getOrCreate()
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
