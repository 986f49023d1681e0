"""Shared fixtures: the Spark session, sample extracts, and empty warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martloom.session import start_session
from martloom.storage.warehouse import Warehouse
from tests.odd_extract import make_edge_case_tables
from tests.support import SqlExtract, write_extract

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # A large UTC offset and daylight saving time expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# The tests run thousands of tiny jobs, so code compilation and file creation dominate the runtime.
QUICK_START_SETTINGS = {
    "spark.default.parallelism": "2",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | QUICK_START_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return start_session()


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples):
    return SqlExtract(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample(samples):
    return SqlExtract(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return SqlExtract(
        write_extract(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return SqlExtract(write_extract(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "odd", "empty"])
def extract(request):
    """Parametrize a test over the realistic, edge-case and empty extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Compute `result` for the module's selected tests concurrently, since a single query leaves most cores idle."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    test_params = (test.callspec.params for test in tests)
    cases = [
        (params["query"], request.getfixturevalue(params["extract"]))
        for params in test_params
    ]

    def run_query(query, extract):
        return query(spark, extract.folder).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(results, query, extract):
    """Return the result of running the test's `query` on its `extract`."""
    return results[query, extract].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
