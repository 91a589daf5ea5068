import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.brute_force.data import SampleDataset
from tests.odd_tables import EdgeCaseTableGenerator, write_tables

_OUTCOME = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a ``side_by_side`` test concurrently when the first is reached, and report each separately.

    Small Spark queries are dominated by single-threaded planning. Marked tests must only use fixtures shared by all their cases.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    test_func = pyfuncitem.function
    if _OUTCOME not in pyfuncitem.stash:
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a non-UTC zone with daylight saving time: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _load_sample_tables(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return SampleDataset(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample():
    """The smallest set of realistic tables."""
    return _load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    """Realistic tables with enough rows to evaluate estimates and models."""
    return _load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Edge-case tables with nulls, duplicates, ties and malformed text."""
    folder = tmp_path_factory.mktemp("odd")
    write_tables(EdgeCaseTableGenerator(seed=1).tables(), folder)
    return SampleDataset(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty tables."""
    folder = tmp_path_factory.mktemp("empty")
    write_tables({}, folder)
    return SampleDataset(folder)


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
