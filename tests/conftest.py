"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.sources.tables import Warehouse
from tests.hostile_tables import write_edge_case_tables
from tests.tables import write_raw_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler, which only slows down thousands of tiny test queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Run a job on raw tables passed as lists of rows. Omitted tables are empty."""

    def run_job(job, **tables):
        return job(spark, write_raw_tables(tmp_path_factory.mktemp("raw"), **tables))

    return run_job


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
