"""Shared fixtures for the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from caseweave.operators.skew import BROADCAST_BYTES_SETTING, SKEW_THRESHOLD_SETTING
from caseweave.session import build_session
from tests.messy_tables import write_empty_tables, write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time, which must not affect wall-clock timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run hundreds of tiny jobs, too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so small tables use the code paths for skewed keys and lookups too large to broadcast."""
    spark.conf.set(SKEW_THRESHOLD_SETTING, "12")
    spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    yield
    spark.conf.unset(SKEW_THRESHOLD_SETTING)
    spark.conf.unset(BROADCAST_BYTES_SETTING)


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    """Run a test with both the default and the lowered skew and broadcast thresholds."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def check_job(request, outcomes):
    """Return a function that runs a check on the test's `job` parameter.

    Tiny jobs leave cores idle, so a test's first case checks all of its jobs concurrently and caches the results.
    """

    def run_check(check) -> None:
        if request.function not in outcomes:
            jobs = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes[request.function] = {
                    job: pool.submit(check, job) for job in jobs
                }
        outcomes[request.function][request.node.callspec.params["job"]].result()

    return run_check
