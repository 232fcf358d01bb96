import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import SMALL_TASK_CONF, session_settings

# Disable the JVM's optimising JIT compiler: its overhead outweighs the gain on many short jobs.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark):
    """Force large-input query plans (salting, tiling, no broadcasts) on a few hundred rows."""
    with session_settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir(pytestconfig):
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("tables", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Parametrize a test over the dataset names."""
    return request.param


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture
def result(query_runs, query, tables):
    """Return the result of the test's ``query`` on the ``tables`` dataset as an Arrow table."""
    return query_runs[query, tables].result()


@pytest.fixture(scope="session")
def query_runs(request, spark):
    """Run the queries of all selected tests concurrently, each in its own Spark session.

    On small tables a query mostly waits for its many short jobs, so this is much faster than
    running them sequentially. The edge-case (``odd``) dataset runs with ``SMALL_TASK_CONF``.
    """

    def run_query(query, input_dir, conf):
        session = spark.newSession()
        with session_settings(session, conf):
            return query(session, input_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(max(1, os.cpu_count() // 2)) as pool:
        for item in request.session.items:
            if "result" in item.fixturenames:
                query, tables = (
                    item.callspec.params["query"],
                    item.callspec.params["tables"],
                )
                input_dir = request.getfixturevalue(f"{tables}_dir")
                conf = SMALL_TASK_CONF if tables == "odd" else {}
                futures[query, tables] = pool.submit(run_query, query, input_dir, conf)
    return futures
