"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from starmart.session import build_session, session_settings
from starmart.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Reduce compilation and allocation overhead, which dominates thousands of tiny jobs.
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with a half-hour offset and DST exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the root directory of the sample tables (scale factors sf0.001, sf0.01 and sf0.1)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_everywhere(spark, sample_dir, awkward_dir, empty_dir):
    """Run a job on all three datasets concurrently, since one small run leaves cores idle."""

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    @cache
    def run_concurrently(job):
        with ThreadPoolExecutor() as pool:
            input_dirs = (sample_dir, awkward_dir, empty_dir)
            return {
                input_dir: pool.submit(run_job, job, input_dir)
                for input_dir in input_dirs
            }

    return run_concurrently


@pytest.fixture
def run(run_everywhere, data_dir):
    """Return a function that gets a job's result on `data_dir` as an Arrow table."""
    return lambda job: run_everywhere(job)[data_dir].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and AQE shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
